"""History table queries: point-in-time snapshots, version listings and change logs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.operators.latest import latest_values
from chartlake.operators.membership import semi_join_keys
from chartlake.operators.sequences import SequenceSpec
from chartlake.versions import (
    VERSION_ORDER,
    hot_ids,
    versions_for_ordering,
    deduplicate_and_number_versions,
)

_VALIDITY_COLUMNS = ("is_current", "valid_from", "valid_to")


def snapshot(history: DataFrame, day: date, columns: Sequence[str]) -> DataFrame:
    """Return the table as of ``day``, keeping the latest version where versions overlap."""
    is_valid = (F.col("valid_from") <= day) & (
        F.isnull("valid_to") | (F.col("valid_to") > day)
    )
    valid_versions = history.filter(F.isnotnull("id") & is_valid)
    return latest_values(
        valid_versions, ["id"], VERSION_ORDER, [*columns, "valid_from"]
    )


def get_versions_for_ids(
    history: DataFrame, ids: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return all current and historical rows for the given distinct ``ids``."""
    versions = semi_join_keys(history.select("id", *columns, *_VALIDITY_COLUMNS), ids)
    return versions.select("*", _version_type())


def get_latest_load_ids(loads: DataFrame) -> DataFrame:
    """Return the distinct ids loaded on the latest ingestion date."""
    (latest_date,) = loads.agg(F.max("ingestion_date")).first()
    return (
        loads.filter(F.col("ingestion_date") == latest_date)
        .select("id")
        .dropna()
        .distinct()
    )


def get_multi_version_rows(history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return all rows for ids with multiple versions, numbered and sorted oldest first per id."""
    order_cols = [
        "valid_from",
        "_is_open",
        "valid_to",
        "extraction_timestamp",
        "raw_json",
    ]
    versions = versions_for_ordering(history).withColumn(
        "_is_open", F.isnull("valid_to")
    )
    sequence_spec = SequenceSpec(
        ["id"], order_cols, number="version_number", size="version_count"
    )
    numbered = sequence_spec.over(
        versions.select("id", *columns, "is_current", *order_cols), hot_ids(history)
    )
    multi_version_rows = numbered.filter("version_count > 1").select(
        "id",
        F.col("version_number").cast("int").alias("version_number"),
        *columns,
        *_VALIDITY_COLUMNS,
        _version_type(),
        "version_count",
    )
    return multi_version_rows.orderBy("id", "version_number")


def build_change_log(history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per version and string column whose value differs from the previous version.

    ``is_reversal`` flags a value that the column held in an earlier version. Every value first
    appears either in version 1 or in a change, so only those rows need to be searched.
    """
    hot_keys = hot_ids(history)
    states = versions_for_ordering(history).select(
        "id", *VERSION_ORDER, F.struct(*columns).alias("state")
    )
    comparisons = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"previous.{name}").alias("old_value"),
            F.col(f"state.{name}").alias("new_value"),
        )
        for name in columns
    )
    initial_and_changed_values = (
        deduplicate_and_number_versions(states, hot_keys, before={"previous": "state"})
        .select("id", "version_number", F.inline(F.array(*comparisons)), "valid_from")
        .withColumnRenamed("valid_from", "changed_on")
        .filter("version_number = 1 OR NOT (old_value <=> new_value)")
    )
    sequence_spec = SequenceSpec(
        ["id", "column_name", "new_value"], ["version_number"], number="arrival"
    )
    changes = sequence_spec.over(initial_and_changed_values, hot_keys).filter(
        "version_number > 1"
    )
    return changes.withColumn("is_reversal", F.col("arrival") > 1).drop("arrival")


def count_status_transitions(encounters: DataFrame) -> DataFrame:
    """Count status transitions between consecutive versions, with mean and max days elapsed."""
    state = F.struct("status", "valid_from").alias("state")
    states = versions_for_ordering(encounters).select("id", *VERSION_ORDER, state)
    versions = deduplicate_and_number_versions(
        states, hot_ids(encounters), before={"previous": "state"}
    )
    transitions = versions.filter("previous IS NOT NULL").select(
        "id",
        F.col("previous.status").alias("from_status"),
        F.col("state.status").alias("to_status"),
        F.datediff("valid_from", "previous.valid_from").alias("days"),
    )
    return transitions.groupBy("from_status", "to_status").agg(
        F.count("*").alias("transitions"),
        F.count_distinct("id").alias("encounters"),
        F.avg("days").alias("avg_days"),
        F.max("days").alias("max_days"),
    )


def _version_type() -> Column:
    label = F.when(F.col("is_current"), "CURRENT VERSION").otherwise(
        "HISTORICAL VERSION"
    )
    return label.alias("version_type")
