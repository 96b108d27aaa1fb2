"""Dry-run a merge to report the changes it would apply and those it would miss."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.config import SilverSpec
from chartlake.operators import scd2
from chartlake.versions import current_records, latest_loads


def pending_changes(
    loads: DataFrame, history: DataFrame, spec: SilverSpec
) -> DataFrame:
    """Classify each id as new, changed, unchanged or absent from the loads."""
    source_df = latest_loads(loads, *scd2.hashed_columns(loads, spec.tracked))
    classified_df = scd2.classify_changes(
        source_df, history.filter("is_current"), spec, with_absent=True
    )
    return classified_df.select("id", "change_type", "current_rows")


def find_undetected_changes(
    loads: DataFrame, history: DataFrame, spec: SilverSpec, columns: Sequence[str]
) -> DataFrame:
    """Return the ``columns`` that differ between source and current rows with matching hashes.

    This happens when a column is not hashed, or different values concatenate to the same string.
    """

    def pack_with_hash(df: DataFrame, alias: str) -> DataFrame:
        record_hash = scd2.record_hash(df, spec.tracked)
        return df.select(
            "id", F.struct(record_hash.alias("record_hash"), *columns).alias(alias)
        )

    source_df = pack_with_hash(latest_loads(loads, *columns), "source")
    target_df = pack_with_hash(current_records(history, *columns), "stored")
    diff_exprs = (
        F.when(~F.equal_null(f"source.{name}", f"stored.{name}"), name)
        for name in columns
    )
    same_hash = F.equal_null("source.record_hash", "stored.record_hash")
    undetected = F.when(same_hash, F.array_compact(F.array(*diff_exprs)))
    diff_df = source_df.join(target_df, "id").select(
        "id", F.explode(undetected).alias("column_name")
    )
    return diff_df.withColumn("is_hashed", F.col("column_name").isin(*spec.tracked))
