"""Exact top-k nearest neighbour search with one KD-tree per vector shard.

Queries are shuffled in blocks, so neither side is broadcast. Each query first searches its home
shard. The kth score found there becomes its minimum score on all other shards, which prunes nodes
and filters out most candidates before the final shuffle. Bounding boxes prune poorly when vectors
are spread evenly over dozens of dimensions; the cost is then that of a blocked matrix product.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from chartlake.llm.arrays import RaggedArray
from chartlake.llm.kd_tree import InnerProduct, KDTree, Metric
from chartlake.llm.texts import ddl_to_arrow_schema
from chartlake.sources.scratch import materialize

# Target number of vectors and queries per task, scaled down above the typical dimension.
# Each vector is shuffled once per block, and each query once per shard.
SHARD_VECTORS = 16_384
BLOCK_QUERIES = 16_384
_TYPICAL_DIMENSION = 64

# ``whole`` is the full-precision integer part of the score, or null if it overflows a bigint.
_NEIGHBOURS_SCHEMA = (
    "query_id bigint, place bigint, vec_id bigint, score double, whole bigint"
)


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, metric: Metric = InnerProduct
) -> DataFrame:
    """Return each query's top ``k`` vectors as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. A query never matches its own id, and
    returns all vectors if there are fewer than ``k``. Ranks start at 1, with ties broken by the
    smaller id. Scores are doubles, or exact 64-bit integers if both inputs have integer embeddings.
    An integer score that overflows is ranked by its approximate value and returned as null.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are
    deduplicated by id, keeping the greatest vector. Shorter vectors, including empty ones, are
    zero-padded. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k is at least 1")
    is_integral = _has_integer_embeddings(vectors) and _has_integer_embeddings(queries)
    element_type = "bigint" if is_integral else "double"
    vectors, queries = (
        materialize(_clean_vectors(df, element_type)) for df in (vectors, queries)
    )
    num_shards = _count_partitions(vectors, SHARD_VECTORS)
    num_blocks = _count_partitions(queries, BLOCK_QUERIES)
    home_shard = _hash_partition_id("shard", num_shards)
    neg_inf = F.lit(-math.inf)
    vectors = vectors.withColumn("shard", home_shard)

    home_queries = queries.withColumns({"shard": home_shard, "floor": neg_inf})
    hits = _search_shards(
        vectors, home_queries, math.ceil(num_blocks / num_shards), k, metric
    )
    if num_shards > 1:
        hits = materialize(hits)
        kth_hits = hits.filter(F.col("place") == k).select(
            F.col("query_id").alias("vec_id"), "score"
        )
        cross_shard_queries = (
            queries.join(kth_hits, "vec_id", "left")
            .withColumn("floor", F.coalesce("score", neg_inf))
            .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1))))
            .filter(F.col("shard") != home_shard)
        )
        hits = hits.union(
            _search_shards(vectors, cross_shard_queries, num_blocks, k, metric)
        )

    rank_window = Window.partitionBy("query_id").orderBy(
        F.desc("score"), F.desc("whole"), "vec_id"
    )
    rank = F.row_number().over(rank_window).alias("rank")
    score = F.col("whole" if is_integral else "score").alias("score")
    return hits.select("query_id", rank, "vec_id", score).filter(F.col("rank") <= k)


def _has_integer_embeddings(rows: DataFrame) -> bool:
    return isinstance(rows.schema["embedding"].dataType.elementType, IntegralType)


def _clean_vectors(rows: DataFrame, kind: str) -> DataFrame:
    typed = rows.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast(f"array<{kind}>")
    )
    is_finite = F.forall(
        "embedding", lambda component: F.abs(component.cast("double")) < math.inf
    )
    valid = typed.filter(F.col("vec_id").isNotNull() & is_finite)
    return valid.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _count_partitions(rows: DataFrame, size: int) -> int:
    (num_elements,) = rows.agg(
        F.sum(F.greatest(F.size("embedding"), F.lit(_TYPICAL_DIMENSION)))
    ).first()
    return math.ceil((num_elements or 1) / (size * _TYPICAL_DIMENSION))


def _hash_partition_id(salt: str, num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(num_partitions)).cast("int")


def _search_shards(
    vectors: DataFrame, queries: DataFrame, num_blocks: int, k: int, metric: Metric
) -> DataFrame:
    """Search each shard with each block of the queries assigned to it."""
    schema = ddl_to_arrow_schema(_NEIGHBOURS_SCHEMA)

    def search_block(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return schema.empty_table()
        points, query_vectors = _to_matrices(shard["embedding"], block["embedding"])
        query_ids = block["vec_id"].to_numpy()
        tree = KDTree(shard["vec_id"].to_numpy(), points)
        # Minimum scores are stored as doubles and may have been rounded up, so subtract one ULP.
        min_scores = np.nextafter(block["floor"].to_numpy(), -np.inf)
        scores, ids = tree.search(query_ids, query_vectors, min_scores, k, metric)
        hits = rows, ranks = np.nonzero(scores > -np.inf)
        in_range = np.abs(scores[hits]) < 2.0**63
        int_scores = pa.array(
            np.where(in_range, scores[hits], 0).astype(np.int64), mask=~in_range
        )
        columns = [
            query_ids[rows],
            ranks + 1,
            ids[hits],
            scores[hits].astype(float),
            int_scores,
        ]
        return pa.table(columns, schema=schema)

    replicated = vectors.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    block_id = _hash_partition_id("block", num_blocks).alias("block")
    query_blocks = queries.select("vec_id", "embedding", "floor", "shard", block_id)
    cogrouped = replicated.groupBy("shard", "block").cogroup(
        query_blocks.groupBy("shard", "block")
    )
    return cogrouped.applyInArrow(search_block, _NEIGHBOURS_SCHEMA)


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to zero-padded matrices of equal width.

    Uses doubles for speed, or long doubles (64-bit mantissa) if integer scores may lose precision.
    """
    arrays = [RaggedArray.from_arrow(column) for column in columns]
    width = max(1, *(vectors.lengths.max() for vectors in arrays))
    max_abs = max(
        np.abs(vectors.values, dtype=float).max(initial=0) for vectors in arrays
    )
    needs_long_double = (
        arrays[0].values.dtype.kind == "i" and width * (2 * max_abs) ** 2 >= 2**53
    )
    dtype = np.longdouble if needs_long_double else np.float64
    matrices = [np.zeros((len(vectors.lengths), width), dtype) for vectors in arrays]
    for matrix, vectors in zip(matrices, arrays, strict=True):
        matrix[np.arange(width) < vectors.lengths[:, None]] = vectors.values
    return matrices
