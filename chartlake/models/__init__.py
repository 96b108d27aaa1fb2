"""Models trained on the silver history tables. Training and scoring both run in Spark."""
