"""Deduplication to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from chartlake.functions.digests import wide_digest
from chartlake.operators.membership import flag_keys, semi_join_keys, estimate_key_bytes
from chartlake.operators.sizes import estimate_input_bytes
from chartlake.sources.scratch import materialize

# Up to this input size, shuffling a wide column is cheaper than the extra write that avoids it.
WIDE_SHUFFLE_BYTES = 1024**3


def latest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the row with the highest ``order`` for each key; nulls rank lowest.

    Spark applies the rank limit in every task before the shuffle (a partial ``WindowGroupLimit``),
    so each task emits one row per key, no matter how many rows of a hot key it reads.
    """
    window = Window.partitionBy(*keys).orderBy(*map(F.desc, order))
    ranked = rows.withColumn("_rank", F.row_number().over(window))
    return ranked.filter("_rank = 1").drop("_rank")


def latest_values(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the non-null keys and ``columns`` of ``latest`` when ``order`` ends in a wide column.

    The wide column, such as a full JSON document, dominates the table size but is only a
    tiebreaker. The latest rows are therefore selected without it, and it is read only for keys
    whose tied rows differ in the requested columns; usually there are none.
    """
    if estimate_input_bytes(rows) <= WIDE_SHUFFLE_BYTES:
        return latest(rows, keys, order).select(*keys, *columns)

    values = F.struct(*columns)
    ranks = rows.groupBy(*keys, F.struct(*order[:-1]).alias("_rank")).agg(
        F.min(values).alias("_least"), F.max(values).alias("_greatest")
    )
    top_ranked = ranks.groupBy(*keys).agg(
        F.max(F.struct("_rank", "_least", "_greatest")).alias("top")
    )
    is_tied = ~F.equal_null("top._least", "top._greatest")
    flagged = top_ranked.select(*keys, "top._greatest.*", is_tied.alias("_is_tied"))
    tie_stats = Observation()
    candidates = materialize(
        flagged.observe(
            tie_stats, estimate_key_bytes(keys, F.col("_is_tied")).alias("size")
        )
    )
    if not tie_stats.get["size"]:
        return candidates.drop("_is_tied")
    tied = semi_join_keys(
        rows, candidates.filter("_is_tied").select(*keys), tie_stats.get["size"]
    )
    resolved = materialize(latest(tied, keys, order).select(*keys, *columns))
    return candidates.filter("NOT _is_tied").drop("_is_tied").unionByName(resolved)


def mask_unused_tiebreaker(
    rows: DataFrame, rank_columns: Sequence[str], wide: str
) -> DataFrame:
    """Null out the ``wide`` tiebreaker, except where rows tied on ``rank_columns`` differ in it.

    Sorting and grouping by the rank columns and the tiebreaker give the same result as before, but
    shuffle far less data. ``wide`` must be a string column without nulls.
    """
    if estimate_input_bytes(rows) <= WIDE_SHUFFLE_BYTES:
        return rows
    hashed = rows.withColumn("_ranking", F.xxhash64(*rank_columns))
    first_differs, second_differs = (
        F.min(half) != F.max(half) for half in wide_digest(wide)
    )
    tied = (
        hashed.groupBy("_ranking")
        .agg((first_differs | second_differs).alias("differs"))
        .filter("differs")
    )
    flagged = flag_keys(hashed, materialize(tied.select("_ranking")), "_is_tied")
    return flagged.withColumn(wide, F.when(F.col("_is_tied"), F.col(wide))).select(
        *rows.columns
    )
