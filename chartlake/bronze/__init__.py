"""The bronze layer: one typed row per fetched resource, partitioned by ingestion date."""
