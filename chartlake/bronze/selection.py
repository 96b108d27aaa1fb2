"""Deduplicate and filter bronze rows for merges and incremental runs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from chartlake.functions.digests import wide_digest
from chartlake.functions.times import MICROS_PER_HOUR, parse_date_time
from chartlake.operators.frames import with_column_no_pushdown, union_labelled
from chartlake.operators.latest import latest
from chartlake.sources.scratch import materialize
from chartlake.versions import load_order


def deduplicate(loads: DataFrame) -> DataFrame:
    """Return the latest row per non-null id, with ``copies`` and ``distinct_payloads`` counts.

    Payloads are compared by hash, so the JSON itself is shuffled only once.
    """
    rows_with_id = loads.filter("id IS NOT NULL")
    counts = rows_with_id.groupBy("id").agg(
        F.count("*").alias("copies"),
        F.count_distinct(*wide_digest("raw_json")).alias("distinct_payloads"),
    )
    return latest(rows_with_id, ["id"], load_order(loads)).join(counts, "id")


def with_meta(df: DataFrame) -> DataFrame:
    """Add the server-assigned ``version_id`` and ``last_updated`` from each row's JSON."""
    doc = F.from_json("raw_json", "meta struct<versionId: string, lastUpdated: string>")
    return with_column_no_pushdown(df, "_doc", doc).select(
        *df.columns,
        F.col("_doc.meta.versionId").alias("version_id"),
        parse_date_time(F.col("_doc.meta.lastUpdated")).alias("last_updated"),
    )


def filter_recently_updated(
    loads: Mapping[str, DataFrame], lookback_days: int
) -> DataFrame:
    """Return rows updated within ``lookback_days`` of their resource type's latest update.

    The result does not depend on the current time. Finding the latest update requires a full scan,
    so the needed columns are materialized during it, which is much cheaper than reparsing the JSON.
    """
    columns = ["id", "last_updated", "ingestion_date", "extraction_timestamp"]
    resource = F.col("resource_type")
    updated_micros = F.unix_micros("last_updated")
    watermarks = Observation()
    observed = union_labelled(loads, lambda df: with_meta(df).select(*columns)).observe(
        watermarks,
        *(
            F.max(F.when(resource == name, updated_micros)).alias(name)
            for name in loads
        ),
    )
    materialized = materialize(observed)
    high_watermark = F.coalesce(
        *(
            F.when(resource == name, F.lit(micros).cast("bigint"))
            for name, micros in watermarks.get.items()
        )
    )
    return materialized.filter(
        high_watermark - updated_micros <= lookback_days * 24 * MICROS_PER_HOUR
    )
