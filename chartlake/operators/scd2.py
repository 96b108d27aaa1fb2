"""Storage-independent transformations for type 2 slowly changing dimensions (SCD2).

A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive). The column names
come from the table's ``SilverSpec``.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.config import SilverSpec
from chartlake.functions.times import utc_text
from chartlake.operators.membership import flag_keys

HASH_SEPARATOR = "||"


def hashed_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the given columns that exist in ``df``, preserving their order."""
    existing = [name for name in columns if name in df.columns]
    if not existing:
        raise ValueError(f"none of the columns {list(columns)} is among {df.columns}")
    return existing


def record_hash(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return the MD5 of the given columns joined by ``||``, skipping nulls and missing columns.

    Skipping nulls keeps the hash compatible with existing histories, but misses a value that
    moves into an adjacent null column; ``SilverSpec.exact_compare`` detects such changes.
    """
    dtypes = dict(df.dtypes)
    string_cols = (
        utc_text(name) if dtypes[name] == "timestamp" else F.col(name).cast("string")
        for name in hashed_columns(df, columns)
    )
    return F.md5(F.concat_ws(HASH_SEPARATOR, *string_cols))


def with_record_hash(df: DataFrame, spec: SilverSpec) -> DataFrame:
    """Add the table's record hash column unless it already exists."""
    if spec.columns.record_hash in df.columns:
        return df
    return df.withColumn(spec.columns.record_hash, record_hash(df, spec.tracked))


def classify_changes(
    source: DataFrame, current: DataFrame, spec: SilverSpec, with_absent: bool = False
) -> DataFrame:
    """Add the record hash, ``change_type``, ``current_rows`` and ``current_since`` to ``source``.

    A key is ``new`` if it has no current rows, ``changed`` if any of them differs from the source,
    and ``unchanged`` otherwise. ``with_absent`` also returns target-only keys as ``absent``.
    On the target side, only one narrow row per key and task is shuffled.
    """
    source = with_record_hash(source, spec)
    current = with_record_hash(current, spec)
    state = _comparison_value(source, spec)
    target_summary = (
        current.filter(spec.has_key)
        .groupBy(*spec.keys)
        .agg(
            F.when(F.min(state) == F.max(state), F.max(state)).alias("_shared_state"),
            F.count("*").alias("current_rows"),
            F.max(spec.columns.valid_from).alias("current_since"),
        )
    )
    joined = source.withColumn("_state", state).join(
        target_summary, list(spec.keys), "full" if with_absent else "left"
    )
    change_type = (
        F.when(F.isnull("current_rows"), "new")
        .when(F.isnull("_state"), "absent")
        .when(F.col("_state") == F.col("_shared_state"), "unchanged")
        .otherwise("changed")
    )
    change_cols = {
        "change_type": change_type,
        "current_rows": F.coalesce("current_rows", F.lit(0)),
    }
    return joined.withColumns(change_cols).drop("_state", "_shared_state")


def classify_daily_changes(
    daily: DataFrame, current: DataFrame, spec: SilverSpec, date_column: str
) -> DataFrame:
    """Apply ``classify_changes`` to one row per key and day, as if earlier days were merged first.

    After a merge, a key's current rows match its source row, so only a key's first day is compared
    with the target table. Each later day is compared with the previous one.
    """
    window = Window.partitionBy(*spec.keys).orderBy(date_column)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    state = _comparison_value(daily, spec)
    change_type = (
        F.when(F.lag(date_column).over(window).isNull(), F.col("change_type"))
        .when(state == F.lag(state).over(window), "unchanged")
        .otherwise("changed")
    )
    was_replaced = F.bool_or(F.col("change_type") != "unchanged").over(preceding_window)
    return (
        classify_changes(daily, current, spec)
        .withColumn("change_type", change_type)
        .withColumn(
            "current_rows", F.when(was_replaced, 1).otherwise(F.col("current_rows"))
        )
    )


def open_versions(
    df: DataFrame, spec: SilverSpec, start_date: date | Column
) -> DataFrame:
    """Mark the rows as current versions, valid from ``start_date``."""
    names = spec.columns
    scd_cols = {
        names.is_current: F.lit(True),
        names.valid_from: F.lit(start_date).cast("date"),
        names.valid_to: F.lit(None).cast("date"),
    }
    return with_record_hash(df, spec).withColumns(scd_cols)


def close_versions(
    target: DataFrame,
    keys: DataFrame,
    spec: SilverSpec,
    end_date: date,
    size: int | None = None,
) -> DataFrame:
    """Return all of ``target``, expiring current rows of the distinct ``keys`` on ``end_date``."""
    names = spec.columns
    should_expire = F.col("_is_replaced") & F.col(names.is_current)
    scd_cols = {
        names.is_current: F.col(names.is_current) & ~should_expire,
        names.valid_to: F.when(should_expire, end_date).otherwise(
            F.col(names.valid_to)
        ),
    }
    return (
        flag_keys(target, keys, "_is_replaced", size)
        .withColumns(scd_cols)
        .drop("_is_replaced")
    )


def build_history_from_daily(
    daily: DataFrame, spec: SilverSpec, date_column: str
) -> DataFrame:
    """Build the SCD2 history equivalent to merging one row per key and day in date order.

    A key has at most one row per calendar day, so window partitions stay small even for hot keys.
    """
    names = spec.columns
    window = Window.partitionBy(*spec.keys).orderBy(date_column)
    state = _comparison_value(daily, spec)
    is_unchanged = state.eqNullSafe(F.lag(state).over(window))
    changes = (
        with_record_hash(daily, spec)
        .withColumn("_confirms", is_unchanged)
        .filter("NOT _confirms")
    )
    next_change_date = F.lead(date_column).over(window)
    scd_cols = {
        names.is_current: next_change_date.isNull(),
        names.valid_from: F.col(date_column).cast("date"),
        names.valid_to: next_change_date.cast("date"),
    }
    return changes.drop("_confirms").withColumns(scd_cols)


def _comparison_value(df: DataFrame, spec: SilverSpec) -> Column:
    """Return the expression used to detect changes between rows with the same key.

    The record hash is rehashed to an integer, which Spark can aggregate without sorting the table.
    """
    if spec.exact_compare:
        return F.struct(*hashed_columns(df, spec.tracked))
    return F.xxhash64(spec.columns.record_hash)
