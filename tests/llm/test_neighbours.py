"""Test KD-tree nearest neighbour search against brute-force scoring of every vector."""

import math

import numpy as np
import pytest

from chartlake.llm import neighbours
from chartlake.llm.kd_tree import Euclidean, InnerProduct, KDTree
from chartlake.llm.neighbours import find_nearest_neighbours
from chartlake.operators.frames import literal_table
from tests.llm.corpus import with_conflicting_columns
from tests.support import values


def vectors_table(spark, rows, element_type="double"):
    return literal_table(
        spark, {"vec_id": "bigint", "embedding": f"array<{element_type}>"}, rows
    )


def brute_force(points, query_ids, k, metric):
    for query_id in query_ids:
        query_vector = points[query_id]
        scores = (
            points @ query_vector
            if metric is InnerProduct
            else -((points - query_vector) ** 2).sum(axis=1)
        )
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:k], start=1)
        )


@pytest.mark.parametrize(("metric", "width"), [(InnerProduct, 12), (Euclidean, 3)])
def test_matches_brute_force_with_many_shards_blocks_and_ties(
    spark, monkeypatch, metric, width
):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 1500)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 40)
    points = np.random.default_rng(1).integers(-6, 7, (4000, width)).astype(float)
    points[::3], points[50] = points[0], 0
    vectors_df = with_conflicting_columns(
        vectors_table(spark, enumerate(points.tolist()))
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 50 = 0"), 7, metric
    )
    assert values(neighbours_df) == list(
        brute_force(points, range(0, 4000, 50), 7, metric)
    )


def test_integer_scores_are_exact_beyond_double_precision(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 300)
    points = np.random.default_rng(3).integers(-9, 10, (900, 3))
    points[:, 0] = 2**31 + 1
    vectors_df = vectors_table(spark, enumerate(points.tolist()), "bigint")
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 50 = 0"), 7
    )
    assert values(neighbours_df) == list(
        brute_force(points, range(0, 900, 50), 7, InnerProduct)
    )


def test_score_overflowing_int64_is_ranked_but_returned_as_null(spark):
    vectors_df = vectors_table(
        spark, enumerate([[4], [-(2**63)], [3], [2**62], [None], []]), "bigint"
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0"), 9
    )
    assert values(neighbours_df) == [
        (0, 1, 3, None),
        (0, 2, 2, 12),
        (0, 3, 5, 0),
        (0, 4, 1, None),
    ]


def test_bounding_boxes_and_score_thresholds_prune_most_points():
    pair_counts = []

    class CountingEuclidean(Euclidean):
        @staticmethod
        def scores(queries, points):
            pair_counts.append(len(queries) * len(points))
            return Euclidean.scores(queries, points)

    points = np.random.default_rng(2).random((30_000, 2))
    ids = np.arange(30_000)
    tree = KDTree(ids, points)
    _, neighbour_ids = tree.search(
        ids[:20], points[:20], np.full(20, -np.inf), 5, CountingEuclidean
    )
    assert list(neighbour_ids.ravel()) == [
        row[2] for row in brute_force(points, range(20), 5, Euclidean)
    ]
    assert sum(pair_counts) < 0.03 * 20 * len(points)
    pair_counts.clear()
    tree.search(ids[:20], points[:20] + 5, np.full(20, -1.0), 5, CountingEuclidean)
    assert pair_counts == []


def test_skips_invalid_vectors_and_zero_pads_short_ones(spark):
    invalid_vectors = [None, [1, None], [math.nan, 1], [math.inf, 1], [1, -math.inf]]
    rows = [*enumerate(invalid_vectors, start=10), (None, [9, 9])]
    rows += [(0, [1, 2]), (0, [1, 2]), (1, [3]), (2, []), (3, [0, 0]), (3, [1, 1, 5])]
    vectors_df = vectors_table(spark, rows)
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 10"), 20
    )
    assert values(neighbours_df) == [(0, 1, 1, 3), (0, 2, 3, 3), (0, 3, 2, 0)]


def test_handles_empty_vectors_or_queries(spark):
    empty_df = vectors_table(spark, [])
    single_row_df = vectors_table(spark, [(0, [1])])
    assert find_nearest_neighbours(empty_df, single_row_df, 3).collect() == []
    assert find_nearest_neighbours(single_row_df, empty_df, 3).collect() == []
