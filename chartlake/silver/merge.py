"""Merge bronze rows into a silver table as a single atomic commit."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from chartlake.config import SilverSpec
from chartlake.lakehouse import SilverTable
from chartlake.operators import scd2
from chartlake.operators.frames import conform_to_schema
from chartlake.operators.latest import latest
from chartlake.operators.membership import flag_keys, estimate_key_bytes, anti_join_keys
from chartlake.schemas import Columns
from chartlake.session import run_concurrently
from chartlake.sources.splits import Route, stage_split
from chartlake.sources.tables import FOLDER, Batch, Snapshot, StagedWrite
from chartlake.versions import load_order

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeStats:
    """Counts of source keys by change type, rejected null-key rows and closed versions."""

    new_records: int = 0
    changed_records: int = 0
    unchanged_records: int = 0
    rejected_records: int = 0
    closed_versions: int = 0

    @classmethod
    def from_figures(cls, metrics: Mapping[str, int]) -> MergeStats:
        return cls(**{field.name: metrics.get(field.name, 0) for field in fields(cls)})

    @property
    def source_records(self) -> int:
        return self.new_records + self.changed_records + self.unchanged_records


@dataclass(frozen=True)
class PreparedMerge:
    """A merge whose files are staged. The table is unchanged until it is published."""

    table: SilverTable
    base: Snapshot
    staged: Sequence[StagedWrite]
    replacing: Sequence[str]
    stats: MergeStats
    rejects: StagedWrite | None = None
    feed: StagedWrite | None = None

    @property
    def rows_written(self) -> int:
        return sum(write.row_count for write in self.staged)

    def publish(self, batch: Batch | None = None) -> MergeStats:
        """Commit the merge. Publishing an already committed ``batch`` is a no-op."""
        for side_table, write in (
            (self.table.rejects, self.rejects),
            (self.table.feed, self.feed),
        ):
            if write:
                side_table.publish(side_table.snapshot(), [write], batch=batch)
        self.table.publish(self.base, self.staged, self.replacing, batch)
        path = self.table.location.path
        log.info(
            "merged into %s, writing %d rows: %s", path, self.rows_written, self.stats
        )
        return self.stats


def merge(
    table: SilverTable, loads: DataFrame, day: date, history: DataFrame | None = None
) -> MergeStats:
    """Merge the latest row per key, effective on ``day``, creating the table if needed.

    New keys are inserted. For a changed key, all current rows are closed and one new version is
    inserted. Keys missing from the loads and changes to untracked columns leave the table as is.
    Rows with a null key go to the rejects table. Raises ``ValueError`` if the merge would close a
    version before its start date, unless the spec allows backdating.

    Pass ``history`` to seed an empty table from an external history, which is copied and merged
    in a single pass.
    """
    return prepare_merge(table, loads, day, history).publish()


def prepare_merge(
    table: SilverTable, loads: DataFrame, day: date, history: DataFrame | None = None
) -> PreparedMerge:
    """Stage all the writes for a ``merge`` without publishing them."""
    base = table.snapshot()
    source = deduplicate_source(loads, table.spec)
    if history is not None and base.folders:
        raise ValueError(
            f"{table.location.path} has rows and cannot take over another history"
        )
    if table.spec.versioned:
        prepare = partial(_prepare_scd2_merge, table, base, source, day, history)
    elif history is None:
        prepare = partial(_prepare_upsert, table, base, source)
    else:
        raise ValueError(
            f"{table.location.path} is unversioned and cannot take over a history"
        )
    prepared, (rejects, null_key_count) = run_concurrently(
        table.spark, prepare, partial(stage_rejects, table, loads)
    )
    stats = replace(prepared.stats, rejected_records=null_key_count)
    return replace(prepared, stats=stats, rejects=rejects)


def deduplicate_source(
    loads: DataFrame, spec: SilverSpec, *extra_keys: str
) -> DataFrame:
    """Return the latest bronze row per non-null key, also grouping by any ``extra_keys``."""
    return latest(
        loads.filter(spec.has_key), [*spec.keys, *extra_keys], load_order(loads)
    )


def select_null_key_rows(table: SilverTable, loads: DataFrame) -> DataFrame:
    """Return the rows with a null key column, conformed to the rejects table's schema."""
    null_key_df = loads.filter(f"NOT ({table.spec.has_key})")
    return conform_to_schema(
        null_key_df, table.rejects.snapshot().columns or dict(loads.dtypes)
    )


def stage_rejects(table: SilverTable, loads: DataFrame) -> tuple[StagedWrite, int]:
    """Stage the null-key rows not yet in the rejects table, and count all null-key rows."""
    snapshot = table.rejects.snapshot()
    staged = table.rejects.stage(select_null_key_rows(table, loads))
    if not staged.row_count or not snapshot.folders:
        return staged, staged.row_count
    null_key_df = table.rejects.scan(staged.columns, staged.folders)
    date_range = null_key_df.agg(
        F.min("ingestion_date"), F.max("ingestion_date")
    ).first()
    existing_df = table.rejects.scan(snapshot.columns, snapshot.folders)
    new_df = null_key_df.exceptAll(
        existing_df.filter(F.col("ingestion_date").between(*date_range))
    )
    return table.rejects.stage(new_df), staged.row_count


def set_aside(table: SilverTable, loads: DataFrame, batch: Batch | None = None) -> None:
    """Idempotently append the null-key rows to the rejects table."""
    table.rejects.publish(
        table.rejects.snapshot(), [stage_rejects(table, loads)[0]], batch=batch
    )


def reject_backdated_merge(table: SilverTable, backdated_count: int) -> None:
    message = (
        f"{backdated_count} keys of {table.location.path} have a later version already"
    )
    if backdated_count and not table.spec.allow_backdating:
        raise ValueError(message)
    if backdated_count:
        log.warning(message)


def backdated_key_count(day: date | Column) -> Column:
    """Build an aggregate counting changed keys whose current version starts after ``day``."""
    starts_later = F.col("current_since") > F.lit(day).cast("date")
    return F.count_if((F.col("change_type") == "changed") & starts_later).alias(
        "backdated"
    )


def change_metrics(spec: SilverSpec) -> list[Column]:
    """Build aggregates over classified rows for ``MergeStats`` and the changed keys' byte size."""
    change_type = F.col("change_type")
    is_changed = change_type == "changed"
    return [
        F.count_if(change_type == "new").alias("new_records"),
        F.count_if(is_changed).alias("changed_records"),
        F.count_if(change_type == "unchanged").alias("unchanged_records"),
        F.zeroifnull(F.sum(F.when(is_changed, F.col("current_rows")))).alias(
            "closed_versions"
        ),
        estimate_key_bytes(spec.keys, is_changed).alias("size"),
    ]


def _prepare_scd2_merge(
    table: SilverTable,
    base: Snapshot,
    source: DataFrame,
    day: date,
    history: DataFrame | None,
) -> PreparedMerge:
    """Stage the new SCD2 versions, then rewrite the folders containing the superseded ones.

    Change detection reads only the table's keys and hashes, and never reads closed versions.
    """
    spec = table.spec
    folders = table.current_folders(base)
    schema = base.columns or dict(source.dtypes) | spec.columns.types
    if history is None:
        target_df = table.scan(schema, folders)
    else:
        target_df = conform_to_schema(scd2.with_record_hash(history, spec), schema)

    classified_df = scd2.classify_changes(
        source, target_df.filter(spec.columns.is_current), spec
    )
    opened_df = scd2.open_versions(classified_df, spec, day)
    inserts, updates, metrics = _stage_changes(
        table, opened_df, schema, backdated_key_count(day)
    )
    reject_backdated_merge(table, metrics["backdated"])
    keys_df = table.scan(schema, updates.folders)[spec.keys]
    stats = MergeStats.from_figures(metrics)
    if history is None:
        candidate_folders = folders if updates.row_count else []
        folders = table.folders_with_keys(
            schema, candidate_folders, keys_df, metrics["size"]
        )
        if not folders:
            return PreparedMerge(table, base, [inserts], [], stats)
        target_df = table.scan(schema, folders)
    rewritten = table.stage(
        scd2.close_versions(target_df, keys_df, spec, day, metrics["size"])
    )
    return PreparedMerge(table, base, [rewritten, inserts, updates], folders, stats)


def _prepare_upsert(
    table: SilverTable, base: Snapshot, source: DataFrame
) -> PreparedMerge:
    """Stage the source rows, then rewrite the folders containing the rows they replace.

    ``merge_action`` records what the latest upsert did to each row, so rows from the previous
    upsert are rewritten too. Values are not compared: every matched row counts as changed.
    """
    join_keys = list(table.spec.keys)
    schema = (base.columns or dict(source.dtypes)) | {"merge_action": "string"}
    target_df = table.scan(schema, base.folders).select(
        *join_keys, F.lit(True).alias("_known")
    )

    is_matched = F.isnotnull("_known")
    merge_columns = {
        "change_type": F.when(is_matched, "changed").otherwise("new"),
        "merge_action": F.when(is_matched, "replaced").otherwise("inserted"),
        "current_rows": F.lit(0),
    }
    classified_df = source.join(target_df, join_keys, "left").withColumns(merge_columns)
    inserts, updates, metrics = _stage_changes(table, classified_df, schema)
    keys_df = table.scan(schema, updates.folders)[join_keys]
    key_bytes = metrics["size"]

    def select_stale_rows(df: DataFrame) -> DataFrame:
        flagged_df = flag_keys(
            df.select(FOLDER, *join_keys, "merge_action"),
            keys_df,
            "_replaced",
            key_bytes,
        )
        return flagged_df.filter("_replaced OR merge_action IS DISTINCT FROM 'kept'")

    folders = table.folders_with(schema, base.folders, select_stale_rows)
    unmatched_df = anti_join_keys(table.scan(schema, folders), keys_df, key_bytes)
    rewritten = table.stage(unmatched_df.withColumn("merge_action", F.lit("kept")))
    stats = MergeStats.from_figures(metrics)
    return PreparedMerge(table, base, [rewritten, inserts, updates], folders, stats)


def _stage_changes(
    table: SilverTable,
    classified_df: DataFrame,
    schema: Columns,
    *extra_metrics: Column,
) -> tuple[StagedWrite, StagedWrite, Mapping[str, int]]:
    """Stage new and changed rows separately, collecting merge metrics in the same Spark job."""
    observation = Observation()
    observed_df = classified_df.observe(
        observation, *change_metrics(table.spec), *extra_metrics
    )
    changes_df = conform_to_schema(observed_df, dict(schema, change_type="string"))
    changes_df = changes_df.filter("change_type != 'unchanged'")
    routes = dict.fromkeys(("new", "changed"), Route(table, list(schema)))
    staged = stage_split(changes_df, F.col("change_type"), routes)
    return staged["new"], staged["changed"], observation.get
