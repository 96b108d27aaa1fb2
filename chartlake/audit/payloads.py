"""Validation of stored and loaded rows against their raw JSON payloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.bronze.flatten import reflatten
from chartlake.bronze.selection import with_meta
from chartlake.schemas import FLAT_COLUMNS
from chartlake.versions import latest_loads


def count_column_drift(
    df: DataFrame, resource: str, keep_zero: bool = False
) -> DataFrame:
    """Count rows per flattened column whose stored value differs from the re-flattened JSON.

    Drift in a tracked column means that the next merge would create versions for unchanged
    records, so run this check before importing a history table or changing a flattening rule.
    """
    columns = list(FLAT_COLUMNS[resource])
    reflattened = reflatten(
        df.withColumn("stored", F.struct(*columns)), resource, keep_zero
    )
    drift_aggs = (
        F.count_if(~F.equal_null(name, f"stored.{name}")).alias(name)
        for name in columns
    )
    counts = reflattened.agg(F.count("*").alias("checked_rows"), *drift_aggs)
    unpivoted = counts.unpivot("checked_rows", columns, "column_name", "differing_rows")
    return unpivoted.select("column_name", "checked_rows", "differing_rows")


def stale_sources(loads: DataFrame) -> DataFrame:
    """Find ids whose latest loaded row has an older server timestamp than another loaded row.

    A merge picks its source row by load order, so it would restore stale values for these ids.
    """
    loads_with_meta = with_meta(loads.filter("id IS NOT NULL"))
    latest_updates = loads_with_meta.groupBy("id").agg(
        F.max("last_updated").alias("newest_update")
    )
    merge_sources = latest_loads(loads_with_meta, "ingestion_date", "last_updated")
    return merge_sources.join(latest_updates, "id").filter(
        "last_updated < newest_update"
    )
