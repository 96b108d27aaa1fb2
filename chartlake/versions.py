"""Version ordering and latest-record selection per id, shared by all layers."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.operators.latest import latest_values, mask_unused_tiebreaker
from chartlake.operators.sequences import SequenceSpec
from chartlake.operators.skew import HotKeys

VERSION_ORDER = ("valid_from", "extraction_timestamp", "raw_json")

CURRENT_ROW_PREDICATE = "is_current AND id IS NOT NULL"


def load_order(bronze_df: DataFrame) -> tuple[str, ...]:
    """Return the bronze sort keys: ingestion date, extraction time, file position if any, content."""
    position_columns = (
        ("file_path", "entry_index") if "file_path" in bronze_df.columns else ()
    )
    return ("ingestion_date", "extraction_timestamp", *position_columns, "raw_json")


def load_days(bronze_df: DataFrame) -> list[date]:
    """Return the distinct ingestion dates of the bronze rows, in ascending order."""
    date_rows = bronze_df.select("ingestion_date").distinct().collect()
    return sorted(date.fromisoformat(day) for (day,) in date_rows)


def latest_loads(bronze_df: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the latest bronze row for each non-null id."""
    return latest_values(
        bronze_df.filter("id IS NOT NULL"), ["id"], load_order(bronze_df), columns
    )


def current_records(
    history_df: DataFrame, *columns: str, **derived: Column
) -> DataFrame:
    """Return ``columns`` and ``derived`` values from the latest current row for each non-null id.

    Interrupted and rerun merges can leave several current rows per id; only the latest is used.
    """
    current_df = history_df.filter(CURRENT_ROW_PREDICATE).withColumns(derived)
    return latest_values(current_df, ["id"], VERSION_ORDER, [*columns, *derived])


def current_ids(history_df: DataFrame) -> DataFrame:
    """Return the distinct non-null ids that have a current row."""
    return history_df.filter(CURRENT_ROW_PREDICATE).select("id").distinct()


def versions_for_ordering(history_df: DataFrame) -> DataFrame:
    """Return rows with a non-null id, for jobs that need ``raw_json`` only as a tiebreaker."""
    return mask_unused_tiebreaker(
        history_df.filter("id IS NOT NULL"), ["id", *VERSION_ORDER[:-1]], "raw_json"
    )


def deduplicate_and_number_versions(
    history_df: DataFrame, hot_keys: HotKeys, **lag_lead_columns: Mapping[str, str]
) -> DataFrame:
    """Deduplicate on non-null id and ``VERSION_ORDER``, adding ``version_number`` and ``copies``.

    Other columns come from an arbitrary duplicate. ``lag_lead_columns`` are the ``before`` and
    ``after`` arguments of a ``SequenceSpec`` over each id's versions. Except for ids in
    ``hot_keys``, deduplication and the window functions share a single shuffle.
    """
    dedup_keys = ["id", *VERSION_ORDER]
    non_key_aggs = [
        F.first(name).alias(name)
        for name in history_df.columns
        if name not in dedup_keys
    ]

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.groupBy(*dedup_keys).agg(F.count("*").alias("copies"), *non_key_aggs)

    sequence_spec = SequenceSpec(
        ["id"], VERSION_ORDER, number="version_number", **lag_lead_columns
    )
    numbered_df = hot_keys.split(
        history_df.filter("id IS NOT NULL"),
        ordinary=lambda df: sequence_spec.in_windows(deduplicate(df.repartition("id"))),
        hot=lambda df: sequence_spec.in_slices(deduplicate(df)),
    )
    return numbered_df.withColumn("version_number", F.col("version_number").cast("int"))


def hot_ids(history_df: DataFrame) -> HotKeys:
    """Find skewed ids, which have so many rows that their versions must be processed in slices."""
    return HotKeys.of(history_df.filter("id IS NOT NULL"), ["id"])


def hot_subjects(history_df: DataFrame) -> HotKeys:
    """Find subjects with too many rows for one task, such as monitored or catch-all patients."""
    return HotKeys.of(history_df.filter("is_current"), ["subject_reference"])
