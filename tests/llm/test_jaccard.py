"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from chartlake.llm import jaccard, representatives
from chartlake.llm.jaccard import choose_size_boundary, find_near_duplicate_groups
from chartlake.llm.representatives import keep_representatives
from chartlake.operators.frames import literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    apply_random_edits,
    random_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import values


def brute_force(rows, width, percent):
    def build_shingles(words):
        starts = range(max(len(words) - width + 1, bool(words)))
        return {tuple(words[start : start + width]) for start in starts}

    shingle_sets = [
        (doc_id, build_shingles(split_words(ascii_lower(text))))
        for doc_id, text in rows
    ]
    component_by_id = {doc_id: {doc_id} for doc_id, _ in rows}
    for (id_a, a), (id_b, b) in combinations(shingle_sets, 2):
        if None not in (id_a, id_b) and a and 100 * len(a & b) >= percent * len(a | b):
            merged = component_by_id[id_a] | component_by_id[id_b]
            component_by_id.update(dict.fromkeys(merged, merged))
    return Counter(
        (doc_id, len(shingles), min(component_by_id[doc_id]))
        for doc_id, shingles in shingle_sets
    )


def make_corpus(seed):
    """Generate clusters near the similarity threshold, chains of overlapping texts and short texts."""
    rng, texts = Random(seed), []
    for length in (3, 9, 14, 25, 40, 80, 200):
        words = random_words(rng, length)
        texts += [
            apply_random_edits(rng, words, rng.randrange(2 + length // 15))
            for _ in range(14)
        ]
        texts += [words[:-num_dropped] for num_dropped in range(1, 4)]
    source_words = random_words(rng, 140)
    texts += [source_words[start : start + 50] for start in range(0, 90, 5)]
    texts += [rng.choices("abc", k=rng.randrange(1, 9)) for _ in range(30)]
    texts = [
        rng.choice([str, str.upper])(" ".join(words)) for words in texts
    ] + 2 * EDGE_CASE_TEXTS
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    return [*rows, rows[20], (rows[40][0], texts[90]), (None, texts[60]), (None, None)]


def assert_equals_brute_force(spark, rows, width=5, percent=80, boundary=None):
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows)), width, percent, boundary
    )
    assert Counter(values(groups_df)) == brute_force(rows, width, percent)


@pytest.mark.parametrize(
    ("width", "percent", "boundary"),
    [(5, 80, None), (5, 80, 0), (5, 80, 35), (2, 50, 10**6)],
)
def test_components_match_brute_force_for_any_size_boundary(
    spark, width, percent, boundary
):
    assert_equals_brute_force(
        spark, make_corpus(boundary or 1), width, percent, boundary
    )


def test_components_match_brute_force_when_groups_are_tiled(
    spark, monkeypatch, many_shards
):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 2)
    assert_equals_brute_force(spark, make_corpus(2))


def test_similarity_threshold_is_inclusive(spark):
    docs = documents(spark, ["a b c d", "a b c d e", "p q r", "p q r s"])
    groups_df = find_near_duplicate_groups(docs, words=1)
    assert values(groups_df) == [(0, 4, 0), (1, 5, 0), (2, 3, 2), (3, 4, 3)]


def test_large_near_duplicate_cluster_needs_no_cross_block_tiles(spark, monkeypatch):
    original_fn = jaccard._tiles_across_blocks
    tile_counts = []

    def record_tile_count(*args):
        tiles_df = original_fn(*args)
        tile_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(jaccard, "_tiles_across_blocks", record_tile_count)
    text = " ".join(random_words(Random(3), 60))
    groups_df = find_near_duplicate_groups(
        documents(spark, [f"{text} {n}" for n in range(2000)])
    )
    assert set(values(groups_df, "component_id")) == {(0,)}
    assert tile_counts == [0]


def test_size_boundary_separates_small_sets_with_high_scan_cost(spark):
    def make_sets(size, scan_cost):
        shingles = F.sequence(F.lit(1), F.lit(size))
        columns = {
            "size": F.lit(size),
            "shingles": shingles,
            "scan_cost": F.lit(scan_cost),
        }
        return spark.range(10).withColumns(columns)

    assert (
        10
        <= choose_size_boundary(make_sets(10, 1500).union(make_sets(1000, 5000)), 80)
        < 1000
    )
    assert choose_size_boundary(make_sets(10, 3).union(make_sets(1000, 5000)), 80) == 0


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_table_or_empty_texts_produce_no_matches(spark, texts):
    assert_equals_brute_force(spark, list(enumerate(texts)))


@pytest.mark.parametrize("broadcast_ids", [0, 10])
def test_keeps_one_representative_per_group(
    spark, monkeypatch, as_if_large, broadcast_ids
):
    monkeypatch.setattr(representatives, "BROADCAST_IDS", broadcast_ids)
    rows = [(1, "a")] * 9 + [(2, "a"), (3, "b"), (None, "c"), (None, "c"), (None, "d")]
    components = [(doc_id, {2: 1}.get(doc_id, doc_id)) for doc_id, _ in rows]
    groups_df = literal_table(
        spark, {"doc_id": "bigint", "component_id": "bigint"}, components
    )
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = keep_representatives(docs, groups_df)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id", "text") == [
        (1, "a"),
        (3, "b"),
        (None, "c"),
        (None, "d"),
    ]
