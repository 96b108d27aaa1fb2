"""Version counts for the silver tables and reconciliation of entry counts across layers."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.operators.frames import literal_table, union_labelled
from chartlake.raw.pages import parse_page_records
from chartlake.schemas import RESOURCE_TYPES


def count_versions(histories: Mapping[str, DataFrame]) -> DataFrame:
    """Count distinct ids and total, current and historical rows per table."""
    counts_by_id = (
        union_labelled(histories, lambda df: df.select("id", "is_current"))
        .groupBy("resource_type", "id")
        .agg(F.count("*").alias("stored"), F.count_if("is_current").alias("open"))
    )
    totals = counts_by_id.groupBy("resource_type").agg(
        F.count("id").alias("unique_ids"),
        F.sum("stored").alias("total_records"),
        F.sum("open").alias("current_versions"),
        (F.sum("stored") - F.sum("open")).alias("historical_versions"),
        F.count_if(F.isnotnull("id") & (F.col("stored") > 1)).alias(
            "multi_version_ids"
        ),
    )
    return _fill_missing_counts(totals, histories)


def count_versions_per_day(histories: Mapping[str, DataFrame]) -> DataFrame:
    """Count the versions opened, closed and valid on every day in each table's date range.

    Rows are counted only on their start and end dates; valid counts come from a running sum.
    """
    boundaries = F.posexplode(F.array("valid_from", "valid_to")).alias("end", "day")
    changes = (
        union_labelled(histories, lambda df: df.select(boundaries))
        .filter("day IS NOT NULL")
        .groupBy("resource_type", "day")
        .agg(
            F.count_if(F.col("end") == 0).alias("opened"), F.sum("end").alias("closed")
        )
    )
    window = Window.partitionBy("resource_type").orderBy("day")
    window_cols = {
        "valid_rows": F.sum(F.col("opened") - F.col("closed")).over(window),
        "quiet_until": F.coalesce(F.date_sub(F.lead("day").over(window), 1), "day"),
    }
    date_spine = changes.withColumns(window_cols).withColumn(
        "as_of_date", F.explode(F.sequence("day", "quiet_until"))
    )
    opened, closed = (
        F.when(F.col("as_of_date") == F.col("day"), F.col(name))
        .otherwise(0)
        .alias(name)
        for name in ("opened", "closed")
    )
    return date_spine.select(
        "resource_type", "as_of_date", opened, closed, "valid_rows"
    )


def reconcile_entry_counts(landed_pages: DataFrame) -> DataFrame:
    """Break down raw entry counts per resource type into skipped, rejected, duplicate and merged."""
    records = (
        parse_page_records(landed_pages, "id: string")
        .filter("is_readable")
        .select(
            "resource_type",
            "entry_count",
            F.posexplode_outer("records.id").alias("at", "id"),
        )
    )

    # Take page-level counts from each page's first row only, to avoid double counting.
    is_first_in_page = F.zeroifnull("at") == 0
    raw_count = F.sum(F.when(is_first_in_page, F.col("entry_count")))
    bronze_count = F.count("at")
    id_count = F.count("id")
    distinct_id_count = F.count_distinct("id")
    reconciliation = records.groupBy("resource_type").agg(
        F.count_if(is_first_in_page).alias("page_count"),
        raw_count.alias("raw_entries"),
        (raw_count - bronze_count).alias("skipped_entries"),
        bronze_count.alias("bronze_records"),
        (bronze_count - id_count).alias("rejected_records"),
        (id_count - distinct_id_count).alias("duplicate_records"),
        distinct_id_count.alias("source_records"),
    )
    return _fill_missing_counts(reconciliation, RESOURCE_TYPES)


def _fill_missing_counts(counts: DataFrame, resources: Iterable[str]) -> DataFrame:
    """Return counts per ``resource_type``, filling in zeros for types with no rows."""
    type_rows = [(resource,) for resource in resources]
    all_types = literal_table(
        counts.sparkSession, {"resource_type": "string"}, type_rows
    )
    return all_types.join(counts, "resource_type", "left").fillna(0)
