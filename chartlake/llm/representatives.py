"""Deduplicate documents by keeping one representative per near-duplicate group."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from chartlake.operators.frames import unique_column_name
from chartlake.operators.skew import salted_join
from chartlake.sources.scratch import materialize_with_shuffle_cleanup

# Use a broadcast join for up to this many ids to avoid shuffling the document text.
BROADCAST_IDS = 1_000_000


def keep_representatives(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` equals their ``component_id`` in ``groups``.

    ``groups`` must have one row per row of ``docs``. Rows with the same id and text are
    deduplicated, even if the id is null. All columns are preserved.
    """
    keep_col = unique_column_name("stays", docs)
    observation = Observation()
    id_stats = groups.groupBy("doc_id").agg(
        F.every(F.col("doc_id").eqNullSafe(F.col("component_id"))).alias(keep_col),
        F.count("*").alias("rows"),
    )
    duplicate_ids = id_stats.filter(~F.col(keep_col) | (F.col("rows") > 1)).drop("rows")
    metrics = F.count("*").alias("ids"), F.count_if(keep_col).alias("repeated")
    duplicate_ids = materialize_with_shuffle_cleanup(
        duplicate_ids.observe(observation, *metrics)
    )
    if observation.get["ids"] <= BROADCAST_IDS:
        flagged = docs.join(F.broadcast(duplicate_ids), "doc_id", "left")
    else:
        flagged = salted_join(docs, duplicate_ids, ["doc_id"], "left")

    columns = [f"`{name}`" for name in docs.columns]
    representatives = flagged.filter(F.coalesce(keep_col, F.lit(True)))
    if not observation.get["repeated"]:
        return representatives.select(*columns)
    needs_dedup = F.col(keep_col).isNotNull() | F.col("doc_id").isNull()
    deduplicated = representatives.filter(needs_dedup).dropDuplicates(
        ["doc_id", "text"]
    )
    return (
        representatives.filter(~needs_dedup).unionByName(deduplicated).select(*columns)
    )
