"""Test Wu-Manber search against a brute-force scan of every position."""

import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from chartlake.llm import decontamination
from chartlake.llm.decontamination import mark_contamination
from chartlake.llm.wu_manber import PatternSet
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    random_words,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, values


def benchmark(spark, texts):
    return documents(spark, texts).withColumnRenamed("doc_id", "item_id")


def brute_force(rows, items):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 12, bool(words))):
            items_by_ngram[words[start : start + 13]].add(item_id)
    ngram_sizes = set(map(len, items_by_ngram))
    for doc_id, text in rows:
        words, hit_positions, matched_items = tokenize(text), set(), set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if words[start : start + size] in items_by_ngram:
                    hit_positions.update(range(start, start + size))
                    matched_items |= items_by_ngram[words[start : start + size]]
        item_ids = tuple(sorted(map(str, matched_items - {None})))
        num_spans = sum(position - 1 not in hit_positions for position in hit_positions)
        yield doc_id, len(words), len(hit_positions), num_spans, item_ids, bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


@pytest.mark.parametrize("length", [1, 2, 3, 7, 13])
def test_shifts_never_skip_a_match(length):
    rng = np.random.default_rng(length)
    symbols = rng.integers(4, size=3000)
    windows = np.lib.stride_tricks.sliding_window_view(symbols, length)
    patterns = np.unique(windows[[0, 500, 511, 512, -1]], axis=0)
    expected = np.argwhere((windows[:, None] == patterns).all(axis=2))
    matches = PatternSet(
        patterns.ravel(), length * np.arange(len(patterns)), length
    ).find(symbols)
    assert sorted(np.transpose(matches).tolist()) == expected.tolist()


@pytest.mark.parametrize("part_bytes", [10**6, 1500])
def test_matches_brute_force_with_single_or_multiple_parts(
    spark, monkeypatch, part_bytes
):
    monkeypatch.setattr(decontamination, "PART_BYTES", part_bytes)
    rng = Random(1)
    source_words = random_words(rng, 120)
    passages = [source_words[start : start + 30] for start in range(0, 90, 9)]
    passages += [["solo"], ["É", "x9"], random_words(rng, 12), ["la"] * 14]
    items = [*enumerate(map(" ".join, passages)), (20, None), (21, "?!")]
    items += [(None, "one"), (2, "solo")]
    texts = [
        " ".join(source_words[:7]),
        " ".join(source_words[7:14]),
        "é X9 É_x9",
        *EDGE_CASE_TEXTS[:-1],
        "la " * 2000,
    ]
    for _ in range(60):
        excerpt = rng.choice([source_words, *passages])[rng.randrange(3) :][
            : rng.randrange(8, 70)
        ]
        words = (
            random_words(rng, rng.randrange(400))
            + excerpt
            + random_words(rng, rng.randrange(3))
        )
        texts.append(
            rng.choice([str, str.upper])(rng.choice([" ", ",\n", "_"]).join(words))
        )
    rows = [*enumerate(texts), (15, texts[15]), (None, texts[16])]

    marked_df = mark_contamination(
        with_conflicting_columns(documents(spark, rows)), benchmark(spark, 2 * items)
    )
    assert Counter(brute_force(rows, items)) == Counter(
        (
            r.doc_id,
            r.n_words,
            r.n_hit,
            len(r.hit_spans),
            tuple(r["items"]),
            r.contaminated,
        )
        for r in marked_df.filter("_found = 'mine' AND _fields = 'mine'").collect()
    )


def test_flags_five_percent_overlap_without_a_shuffle(spark):
    docs = documents(spark, ["hit" + " a" * 19, "hit" + " a" * 20])
    marked_df = mark_contamination(docs, benchmark(spark, ["Hit."]))
    assert "Exchange" not in get_physical_plan(marked_df)
    assert values(marked_df, "doc_id", "contaminated") == [(0, True), (1, False)]


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        mark_contamination(documents(spark, []), benchmark(spark, ["a"])).collect()
        == []
    )
    marked_df = mark_contamination(
        documents(spark, ["a b", None]), benchmark(spark, [])
    )
    assert values(marked_df, "n_words", "n_hit", "contaminated") == [
        (0, 0, False),
        (2, 0, False),
    ]
