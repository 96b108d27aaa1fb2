"""Verify that a merge versioned the expected keys and left all other keys unchanged."""

import logging
from dataclasses import dataclass, fields
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.config import SilverSpec
from chartlake.functions.digests import digest
from chartlake.lakehouse import SilverTable
from chartlake.operators import scd2
from chartlake.operators.membership import semi_join_keys
from chartlake.silver.merge import MergeStats, deduplicate_source, prepare_merge

log = logging.getLogger(__name__)


class MergeCheckError(Exception):
    """Raised when a table's changes are inconsistent with a correct merge."""


@dataclass(frozen=True)
class RowCounts:
    """Current and historical row counts of a table before and after a merge."""

    current_before: int
    historical_before: int
    current_after: int
    historical_after: int


def merge_with_verification(
    table: SilverTable, loads: DataFrame, day: date, expected_keys_df: DataFrame
) -> tuple[MergeStats, RowCounts]:
    """Stage a merge, such as a manual correction, and publish it only if ``verify_merge`` passes.

    Only keys in ``expected_keys_df`` may change, and each must unless it already matches the source.
    """
    prepared = prepare_merge(table, loads, day)
    base = prepared.base
    retained = [folder for folder in base.folders if folder not in prepared.replacing]
    added = [folder for write in prepared.staged for folder in write.folders]
    before_df = table.scan(base.columns, base.folders)
    after_df = table.scan(base.columns, retained + added)
    source_df = deduplicate_source(semi_join_keys(loads, expected_keys_df), table.spec)
    counts = verify_merge(
        before_df,
        after_df,
        table.spec,
        _new_or_changed_keys(source_df, before_df, table.spec),
    )
    return prepared.publish(), counts


def _new_or_changed_keys(
    source_df: DataFrame, target_df: DataFrame, spec: SilverSpec
) -> DataFrame:
    """Return the source keys whose current row is missing or differs from the source."""
    state = F.struct(
        *(spec.tracked if spec.exact_compare else [spec.columns.record_hash])
    )
    incoming_df = scd2.with_record_hash(source_df, spec).select(
        *spec.keys, state.alias("wanted")
    )
    current_df = (
        target_df.filter(spec.columns.is_current)
        .select(*spec.keys, state.alias("held"))
        .distinct()
    )
    joined_df = incoming_df.join(current_df, list(spec.keys), "left")
    return (
        joined_df.filter("wanted IS DISTINCT FROM held").select(*spec.keys).distinct()
    )


def verify_merge(
    before_df: DataFrame,
    after_df: DataFrame,
    spec: SilverSpec,
    expected_keys_df: DataFrame,
) -> RowCounts:
    """Compare a table before and after a merge, given the distinct keys expected to change.

    Raises ``MergeCheckError`` if any other key's rows differ, or if an expected key does not
    have all its previous rows closed and one new current row. Rows are compared by the sum of
    their digests, so only one narrow row per key and task is shuffled.
    """
    row_digest = digest(*before_df.columns).cast("decimal(20)")
    is_current = F.col(spec.columns.is_current)
    old_df, new_df = (
        df.select(
            *spec.keys,
            is_current,
            F.lit(sign).alias("sign"),
            row_digest.alias("digest"),
        )
        for df, sign in ((before_df, -1), (after_df, 1))
    )
    is_after = F.col("sign") == 1
    key_stats_df = (
        old_df.unionByName(new_df)
        .groupBy(*spec.keys)
        .agg(
            F.count_if(~is_after & is_current).alias("current_before"),
            F.count_if(~is_after & ~is_current).alias("historical_before"),
            F.count_if(is_after & is_current).alias("current_after"),
            F.count_if(is_after & ~is_current).alias("historical_after"),
            (F.sum(F.col("sign") * F.col("digest")) != 0).alias("differs"),
        )
        .join(
            expected_keys_df.withColumn("is_expected", F.lit(True)),
            list(spec.keys),
            "full",
        )
    )
    is_versioned = F.expr(
        "current_after = 1 AND historical_after = historical_before + current_before"
    )
    *totals, unexpected, invalid = key_stats_df.agg(
        *(F.zeroifnull(F.sum(field.name)) for field in fields(RowCounts)),
        F.count_if(F.col("differs") & F.isnull("is_expected")),
        F.count_if(F.col("is_expected") & ~is_versioned.eqNullSafe(True)),
    ).first()
    if unexpected or invalid:
        raise MergeCheckError(
            f"{unexpected} keys changed unexpectedly, {invalid} are badly versioned"
        )
    counts = RowCounts(*totals)
    log.info("merge verified: %s", counts)
    return counts
