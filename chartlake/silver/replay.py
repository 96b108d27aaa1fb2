"""Derive SCD2 versions directly from daily loads, for backfills and late-arriving data."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.config import SilverSpec
from chartlake.lakehouse import SilverTable
from chartlake.operators import scd2
from chartlake.operators.frames import conform_to_schema
from chartlake.operators.membership import estimate_key_bytes, join_lookup
from chartlake.session import run_concurrently
from chartlake.silver.merge import select_null_key_rows, deduplicate_source, set_aside
from chartlake.sources.tables import FOLDER, Batch, Snapshot, StagedWrite


def replay_loads(loads: DataFrame, spec: SilverSpec) -> DataFrame:
    """Compute in one pass the versions that merging each load day in order would produce."""
    daily_df = deduplicate_source(loads, spec, "ingestion_date")
    return scd2.build_history_from_daily(daily_df, spec, "ingestion_date")


def backfill(table: SilverTable, loads: DataFrame) -> int:
    """Overwrite the table with the history of all load days and return the number of versions."""
    version_count, _ = run_concurrently(
        table.spark,
        partial(table.overwrite, replay_loads(loads, table.spec)),
        partial(table.rejects.overwrite, select_null_key_rows(table, loads)),
    )
    return version_count


def restate(
    table: SilverTable, loads: DataFrame, arrived: DataFrame, batch: Batch | None = None
) -> None:
    """Restate the history to include the bronze rows in ``arrived``, however late they are.

    ``loads`` must contain all bronze rows from the earliest day in ``arrived`` onward, including
    ``arrived`` itself. The stored versions alone are not enough: late data can split a version
    that a later load left unchanged.
    """
    base = table.snapshot()
    if base.holds(batch):
        return
    (staged, replaced_folders), _ = run_concurrently(
        table.spark,
        partial(_stage_restatement, table, base, loads, arrived),
        partial(set_aside, table, arrived, batch),
    )
    table.publish(base, [staged], replaced_folders, batch)


def _stage_restatement(
    table: SilverTable, base: Snapshot, loads: DataFrame, arrived: DataFrame
) -> tuple[StagedWrite, list[str]]:
    """Replay each key from its earliest day in ``arrived``.

    Versions that ended before that day cannot change, so only folders with affected versions are
    rewritten. A version that extends into that day seeds the replay in place of all earlier loads.
    Returns the staged write and the folders it replaces.
    """
    spec, scd_cols = table.spec, table.spec.columns
    schema = base.columns or dict(loads.dtypes) | scd_cols.types
    load_day = F.col("ingestion_date")
    since = F.col("_since")
    valid_from = F.col(scd_cols.valid_from)
    keys_df = (
        arrived.filter(spec.has_key)
        .groupBy(*spec.keys)
        .agg(F.min(load_day).alias("_since"))
    )
    min_day, key_bytes = keys_df.agg(
        F.min(since), estimate_key_bytes([*spec.keys, "_since"])
    ).first()
    if min_day is None:
        return StagedWrite(schema, [], 0), []

    def with_replay_start(df: DataFrame) -> DataFrame:
        return join_lookup(df, keys_df, spec.keys, key_bytes)

    def select_restated_rows(df: DataFrame) -> DataFrame:
        return with_replay_start(
            df.select(FOLDER, *spec.keys, scd_cols.valid_to)
        ).filter(is_restated)

    overlaps_replay = F.isnull(scd_cols.valid_to) | (
        F.col(scd_cols.valid_to) >= since.cast("date")
    )
    is_restated = since.isNotNull() & overlaps_replay
    folders = table.folders_with(schema, base.folders, select_restated_rows)
    target_df = with_replay_start(table.scan(schema, folders))

    is_replayed = load_day >= since
    seed_day = F.when(
        ~is_replayed & (valid_from < since.cast("date")), valid_from.cast("string")
    )
    replaced_df = target_df.filter(is_restated).withColumn(
        "_day", seed_day.otherwise(load_day)
    )
    replay_df = with_replay_start(loads.filter(load_day >= min_day)).filter(is_replayed)
    replay_df = replay_df.withColumn("_day", load_day).drop("_since")
    seed_df = conform_to_schema(
        replaced_df.filter(~is_replayed), dict(replay_df.dtypes)
    )
    daily_df = deduplicate_source(seed_df.union(replay_df), spec, "_day")
    versions_df = scd2.build_history_from_daily(daily_df, spec, "_day")
    versions_df = conform_to_schema(
        _preserve_start_dates(versions_df, replaced_df, spec), schema
    )
    return (
        table.stage(
            conform_to_schema(target_df.filter(~is_restated), schema).union(versions_df)
        ),
        folders,
    )


def _preserve_start_dates(
    versions_df: DataFrame, replaced_df: DataFrame, spec: SilverSpec
) -> DataFrame:
    """Keep the start date of a version merged after its load day, if versions stay in order."""
    scd_cols = spec.columns
    join_keys = [*spec.keys, "_day", spec.columns.record_hash]
    late_df = replaced_df.filter(
        F.col(scd_cols.valid_from) > F.col("_day").cast("date")
    )
    start_dates_df = late_df.groupBy(*join_keys).agg(
        F.min(scd_cols.valid_from).alias("_merged_on")
    )
    is_in_order = F.col("_merged_on") <= F.coalesce(scd_cols.valid_to, "_merged_on")
    valid_from = F.when(is_in_order, F.col("_merged_on")).otherwise(
        F.col(scd_cols.valid_from)
    )
    valid_to = F.lead(valid_from).over(Window.partitionBy(*spec.keys).orderBy("_day"))
    validity_columns = {scd_cols.valid_from: valid_from, scd_cols.valid_to: valid_to}
    return versions_df.join(start_dates_df, join_keys, "left").withColumns(
        validity_columns
    )
