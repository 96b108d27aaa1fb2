"""Silver layer: SCD Type 2 history of every record, with a validity date range per version."""
