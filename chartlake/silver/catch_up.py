"""Resumable backfill of pending load days, with one merge per day.

A day is checkpointed in the same atomic commit that publishes its rows. Readers never see a
partial day, and a restarted job can resume from the table's state alone.

Each job prepares several days, so a folder with changed keys is rewritten only once per job.
Each row is written once in its final state. A row that is current after one of these days and
closed on a later one is also written as an intermediate row in the "passing" section, which the
earlier day's commit adds and the later day's commit removes.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import partial
from itertools import chain, combinations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from chartlake.config import SilverSpec
from chartlake.lakehouse import SECTION_COLUMN, SilverTable
from chartlake.operators import scd2
from chartlake.operators.frames import conform_to_schema
from chartlake.operators.membership import join_lookup
from chartlake.schemas import Columns
from chartlake.session import run_concurrently
from chartlake.silver.merge import (
    MergeStats,
    PreparedMerge,
    backdated_key_count,
    change_metrics,
    deduplicate_source,
    reject_backdated_merge,
    set_aside,
)
from chartlake.sources.scratch import materialized
from chartlake.sources.splits import Route, stage_split
from chartlake.sources.tables import Batch, Snapshot, StagedWrite
from chartlake.versions import load_days

# Limits the number of intermediate-row folders and the work lost if a job is interrupted.
DAYS_PER_JOB = 7

_DAY_BATCH_PREFIX = "load day "
_FEED_COLUMNS = {"merge_date": "date", "change_type": "string"}


def catch_up(
    table: SilverTable, loads: DataFrame, with_feed: bool = False
) -> dict[date, MergeStats]:
    """Merge each load day that has not been committed to the table, in ascending order.

    ``with_feed`` appends the rows that each merge closes or inserts to the table's change feed,
    with the ``merge_date`` and a ``change_type`` of "closed", "new" or "changed".
    """
    pending_merges = prepare_pending_days(table, loads, with_feed)
    return {
        day: publish_day(day, prepared_merge) for day, prepared_merge in pending_merges
    }


def merged_days(table: SilverTable) -> list[date]:
    batch_names = (
        name for name in table.snapshot().batches if name.startswith(_DAY_BATCH_PREFIX)
    )
    return sorted(
        date.fromisoformat(name.removeprefix(_DAY_BATCH_PREFIX)) for name in batch_names
    )


def publish_day(day: date, prepared_merge: PreparedMerge) -> MergeStats:
    return prepared_merge.publish(Batch(f"{_DAY_BATCH_PREFIX}{day}"))


def prepare_pending_days(
    table: SilverTable, loads: DataFrame, with_feed: bool = False
) -> Iterator[tuple[date, PreparedMerge]]:
    """Yield a prepared merge per pending day. Each must be published before requesting the next."""
    committed_days = merged_days(table)
    days = [day for day in load_days(loads) if day not in committed_days]
    if days and committed_days and days[0] < committed_days[-1]:
        raise ValueError(
            f"{days[0]} came after {committed_days[-1]} was merged; restate it instead"
        )
    if not table.exists():
        table.create(dict(loads.dtypes) | table.spec.columns.types)
    if with_feed and not table.feed.exists():
        table.feed.create(_FEED_COLUMNS | table.snapshot().columns)
    for start in range(0, len(days), DAYS_PER_JOB):
        yield from _prepare_multi_day_merge(
            table, loads, days[start : start + DAYS_PER_JOB], with_feed
        )


def _prepare_multi_day_merge(
    table: SilverTable, loads: DataFrame, days: Sequence[date], with_feed: bool
) -> Iterator[tuple[date, PreparedMerge]]:
    spec, snapshot = table.spec, table.snapshot()
    folders = table.current_folders(snapshot)
    current = table.scan(snapshot.columns, folders).filter(spec.columns.is_current)
    backlog = loads.filter(F.col("ingestion_date").between(str(days[0]), str(days[-1])))
    deduped = deduplicate_source(backlog, spec, "ingestion_date")
    classified = _with_next_change(
        scd2.classify_daily_changes(deduped, current, spec, "ingestion_date"), spec
    )
    classified, unchanged_counts = _observe_daily_counts(
        classified, days, "change_type = 'unchanged'"
    )
    missing_key_rows, rejected_counts = _observe_daily_counts(
        backlog.filter(f"NOT ({spec.has_key})"), days
    )

    with materialized(classified.filter("change_type != 'unchanged'")) as changes:
        stats, keys_size = _daily_stats(table, changes)
        first_changes = changes.filter("change_type = 'changed' AND _is_first_change")
        close_dates = first_changes.select(
            *spec.keys, F.col("ingestion_date").alias("_closed_on")
        )
        folders = table.folders_with_keys(
            snapshot.columns, folders, close_dates[spec.keys], keys_size
        )
        existing_versions = join_lookup(
            table.scan(snapshot.columns, folders), close_dates, spec.keys, keys_size
        )
        new_versions = scd2.open_versions(changes, spec, F.col("ingestion_date"))
        versions = _version_lifetimes(existing_versions, new_versions, spec)
        staged_groups, _ = run_concurrently(
            table.spark,
            partial(
                _stage_version_groups, table, versions, list(snapshot.columns), days
            ),
            partial(set_aside, table, missing_key_rows),
        )
        feeds = _stage_change_feeds(
            table,
            new_versions,
            staged_groups,
            snapshot.columns,
            days if with_feed else [],
        )
    for day_index, day in enumerate(days, start=1):
        added = [
            group
            for (start, _), group in staged_groups.items()
            if max(start, 1) == day_index
        ]
        removed = [
            group.folders
            for (_, end), group in staged_groups.items()
            if end == day_index
        ]
        replaced = list(chain(folders, *removed))
        day_stats = replace(
            stats.get(day, MergeStats()),
            unchanged_records=unchanged_counts.get[str(day)],
            rejected_records=rejected_counts.get[str(day)],
        )
        yield day, PreparedMerge(
            table, snapshot, added, replaced, day_stats, feed=feeds.get(str(day))
        )
        snapshot = table.snapshot()


def _with_next_change(classified: DataFrame, spec: SilverSpec) -> DataFrame:
    """Add the date of each key's next change and a flag for rows with no earlier change.

    Classification already sorted the rows by key and day, so no additional shuffle is needed.
    """
    key_window = Window.partitionBy(*spec.keys).orderBy("ingestion_date")
    preceding = key_window.rowsBetween(Window.unboundedPreceding, -1)
    following = key_window.rowsBetween(1, Window.unboundedFollowing)
    changed_on = F.when(F.col("change_type") != "unchanged", F.col("ingestion_date"))
    change_columns = {
        "_closed_on": F.min(changed_on).over(following),
        "_is_first_change": F.count(changed_on).over(preceding) == 0,
    }
    return classified.withColumns(change_columns)


def _observe_daily_counts(
    rows: DataFrame, days: Sequence[date], condition: str = "true"
) -> tuple[DataFrame, Observation]:
    """Attach an observation that counts rows matching ``condition`` per load day during the write."""
    observation = Observation()
    matching_date = F.when(F.expr(condition), F.col("ingestion_date"))
    daily_counts = (
        F.count_if(matching_date == day).alias(day) for day in map(str, days)
    )
    return rows.observe(observation, *daily_counts), observation


def _daily_stats(
    table: SilverTable, changes: DataFrame
) -> tuple[dict[date, MergeStats], int]:
    """Return per-day statistics for new and changed keys, and the total size of the changed keys."""
    day = F.col("ingestion_date")
    daily_metrics = (
        changes.groupBy(day.cast("date").alias("day"))
        .agg(backdated_key_count(day), *change_metrics(table.spec))
        .collect()
    )
    reject_backdated_merge(table, sum(row.backdated for row in daily_metrics))
    stats = {row.day: MergeStats.from_figures(row.asDict()) for row in daily_metrics}
    return stats, sum(row.size for row in daily_metrics)


def _version_lifetimes(
    existing_versions: DataFrame, new_versions: DataFrame, spec: SilverSpec
) -> DataFrame:
    """Union existing and new versions, with the load days that open and close them, if any."""
    closed_on = F.when(F.col(spec.columns.is_current), F.col("_closed_on"))
    new_versions = new_versions.withColumn("_opened_on", F.col("ingestion_date"))
    columns = dict(existing_versions.dtypes, _opened_on="string")
    existing_versions = existing_versions.withColumn("_closed_on", closed_on)
    return conform_to_schema(new_versions, columns).union(
        conform_to_schema(existing_versions, columns)
    )


def _stage_version_groups(
    table: SilverTable,
    versions: DataFrame,
    columns: Sequence[str],
    days: Sequence[date],
) -> dict[tuple[int, int], StagedWrite]:
    """Stage rows grouped by (day added, day removed), as 1-based indexes into ``days`` or 0 if none.

    A folder seeded through SQL also contains previously closed rows, which go in group (0, 0).
    """
    all_days = F.lit([str(day) for day in days])
    start = F.coalesce(F.array_position(all_days, F.col("_opened_on")), F.lit(1))
    end = F.coalesce(F.array_position(all_days, F.col("_closed_on")), start)
    final_flags = F.when(start < end, F.lit([False, True])).otherwise(F.lit([True]))
    is_final = F.col("_is_final")
    rows = table.arranged(
        _close_final_states(
            versions.withColumn("_is_final", F.explode(final_flags)), table.spec
        )
    )
    rows = rows.withColumn(
        SECTION_COLUMN, F.when(is_final, F.col(SECTION_COLUMN)).otherwise("passing")
    )
    route_key = (
        F.when((F.col(SECTION_COLUMN) == "closed") & F.isnull("_closed_on"), "0-0")
        .when(is_final, F.concat(end, F.lit("-0")))
        .otherwise(F.concat_ws("-", start, end))
    )

    day_indexes = range(1, len(days) + 1)
    group_keys = [
        (0, 0),
        *((index, 0) for index in day_indexes),
        *combinations(day_indexes, 2),
    ]
    route_names = [f"{added}-{removed}" for added, removed in group_keys]
    staged = stage_split(
        rows, route_key, dict.fromkeys(route_names, Route(table, columns))
    )
    return dict(zip(group_keys, map(staged.get, route_names), strict=True))


def _stage_change_feeds(
    table: SilverTable,
    new_versions: DataFrame,
    staged_groups: Mapping[tuple[int, int], StagedWrite],
    columns: Columns,
    days: Sequence[date],
) -> dict[str, StagedWrite]:
    """Stage each day's change feed: the inserted and closed rows as of that day's merge.

    Closed rows are read from their newly staged folders to avoid scanning other stored rows.
    """
    if not days:
        return {}
    staged_folders = [
        folder
        for (start, _), group in staged_groups.items()
        if start
        for folder in group.folders
    ]
    closed = table.scan(columns, table.closed_folders(Snapshot(folders=staged_folders)))
    scd_columns = table.spec.columns
    schema = _FEED_COLUMNS | columns
    close_metadata = {
        "merge_date": F.col(scd_columns.valid_to).cast("date"),
        "change_type": F.lit("closed"),
    }
    inserted = new_versions.withColumn("merge_date", F.col(scd_columns.valid_from))
    rows = conform_to_schema(inserted, schema).union(
        conform_to_schema(closed.withColumns(close_metadata), schema)
    )
    route = Route(table.feed, list(table.feed.snapshot().columns))
    day = F.col("merge_date").cast("string")
    return stage_split(rows, day, dict.fromkeys(map(str, days), route))


def _close_final_states(versions: DataFrame, spec: SilverSpec) -> DataFrame:
    """Set the end date and clear the current flag on final-state rows that have a close date."""
    scd_columns = spec.columns
    should_close = F.col("_is_final") & F.isnotnull("_closed_on")
    valid_to = F.when(should_close, F.col("_closed_on").cast("date")).otherwise(
        F.col(scd_columns.valid_to)
    )
    is_current = F.col(scd_columns.is_current) & ~should_close
    return versions.withColumns(
        {scd_columns.is_current: is_current, scd_columns.valid_to: valid_to}
    )
