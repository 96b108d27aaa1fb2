"""End-to-end pipelines that set up a lakehouse and refresh all of its layers."""
