"""Incrementally maintain the condition analysis from a stream of conditions.

Spark's state store keeps the latest record per id, so a batch looks up only its own ids. A narrow
state table records the group and patient each id is counted under. It is hash-bucketed by group
and patient, so distinct patient counts are additive across buckets. A batch rewrites only the
buckets that its ids enter or leave, and applies the delta to the gold table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartlake.operators.frames import union_all
from chartlake.operators.membership import anti_join_keys
from chartlake.sources.location import Location
from chartlake.sources.scratch import materialized
from chartlake.sources.tables import Batch, Table
from chartlake.streaming.runner import start_batches

_GROUP_KEYS = ("code_code", "code_display", "clinical_status")
_STATE_KEYS = (*_GROUP_KEYS, "subject_reference", "bucket")
_ORDER_COLUMNS = ("ingestion_date", "extraction_timestamp", "raw_json")
_METRIC_COLUMNS = ("condition_count", "unique_patients")


def start_condition_analysis(
    gold: Table,
    counted_at: Location,
    conditions: DataFrame,
    checkpoint: str,
    buckets: int,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain condition and distinct patient counts per diagnosis and status in ``gold``.

    The number of ``buckets`` must stay the same for the life of the checkpoint.
    """
    state_table = Table(counted_at, ["bucket"])
    bucket_hash = F.xxhash64(*_GROUP_KEYS, F.coalesce("subject_reference", "id"))
    record = F.struct(*_ORDER_COLUMNS, *_STATE_KEYS)
    latest_df = (
        conditions.filter("id IS NOT NULL")
        .withColumn("bucket", F.pmod(bucket_hash, F.lit(buckets)).cast("int"))
        .groupBy("id")
        .agg(F.max(record).alias("top"), F.collect_set("bucket").alias("seen"))
        .select("id", *(f"top.{name}" for name in _STATE_KEYS), "seen")
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        # A replayed batch must still be computed, or Spark does not commit the streaming state.
        with materialized(batch_df) as updates_df:
            _apply_updates(gold, state_table, updates_df, batch)

    return start_batches(
        latest_df, process_batch, checkpoint, every, "update", large_state=True
    )


def _apply_updates(
    gold: Table, state_table: Table, updates_df: DataFrame, batch: Batch
) -> None:
    """Upsert a batch into the state table and apply the resulting delta to ``gold``.

    Gold commits first. After a failure between the two commits, the retry skips the applied delta.
    """
    base = state_table.snapshot()
    upserts_df = updates_df.drop("seen")
    if base.holds(batch):
        return
    affected_buckets = updates_df.select(F.explode("seen")).distinct().collect()
    folders = base.folders_in({f"bucket={bucket}" for (bucket,) in affected_buckets})
    existing_df = state_table.scan(dict(upserts_df.dtypes), folders)
    merged_df = anti_join_keys(existing_df, upserts_df.select("id")).union(upserts_df)
    staged = state_table.stage(merged_df.hint("rebalance", "bucket"))

    metric_dfs = [
        _aggregate_metrics(state_table.scan(staged.columns, staged.folders), 1),
        _aggregate_metrics(existing_df, -1),
    ]
    if gold.exists():
        metric_dfs.append(gold.read())
    totals_df = (
        union_all(metric_dfs)
        .groupBy(*_GROUP_KEYS)
        .agg(*(F.sum(name).alias(name) for name in _METRIC_COLUMNS))
    )
    gold.overwrite(totals_df.filter("condition_count > 0"), batch)
    state_table.publish(base, [staged], folders, batch)


def _aggregate_metrics(state_df: DataFrame, sign: int) -> DataFrame:
    metrics_df = state_df.groupBy(*_GROUP_KEYS).agg(
        sign * F.count("*"), sign * F.count_distinct("subject_reference")
    )
    return metrics_df.toDF(*_GROUP_KEYS, *_METRIC_COLUMNS)
