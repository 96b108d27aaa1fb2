"""Test substring deduplication against a brute-force index of all word n-grams."""

from collections import Counter
from random import Random

import pytest

from chartlake.llm.repeats import remove_repeated_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_words,
    with_conflicting_columns,
    split_words,
)


def brute_force(rows, size):
    def enumerate_ngrams(words):
        return enumerate(zip(*(words[start:] for start in range(size)), strict=False))

    first_doc_by_ngram = {}
    for id, text in sorted(row for row in rows if None not in row):
        for _, ngram in enumerate_ngrams(split_words(text)):
            first_doc_by_ngram.setdefault(ngram, id)
    for id, text in rows:
        words = split_words(text)
        starts = [
            p
            for p, ngram in enumerate_ngrams(words)
            if id is not None and first_doc_by_ngram[ngram] < id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(size)
        }
        yield id, len(words), " ".join(
            w for p, w in enumerate(words) if p not in removed_positions
        )


def make_corpus(size):
    rng = Random(size)
    passages = [
        random_words(rng, length) for length in (size - 1, size, size + 1, 4 * size)
    ]
    texts = [
        random_words(rng, rng.randrange(size + 1))
        + rng.choice(passages)
        + random_words(rng, 3)
        for _ in range(120)
    ]
    texts += [apply_random_edits(rng, passages[-1], edits % 4) for edits in range(20)]
    texts += [rng.choices("ab", k=3 * size) for _ in range(10)]
    texts = [
        rng.choice([" ", "\n", "\t "]).join(words) for words in texts
    ] + 2 * EDGE_CASE_TEXTS
    rows = list(
        zip(rng.sample(range(-(2**62), 2**62 - 1), len(texts)), texts, strict=True)
    )
    return [*rows, rows[0], (rows[1][0], texts[2]), (None, texts[3]), (None, None)]


def assert_equals_brute_force(spark, size):
    rows = make_corpus(size)
    actual = remove_repeated_spans(
        with_conflicting_columns(documents(spark, rows)), size
    ).collect()
    assert Counter((r.doc_id, r.n_words, r.text) for r in actual) == Counter(
        brute_force(rows, size)
    )


@pytest.mark.parametrize("size", [1, 7, 50])
def test_removes_only_ngrams_seen_in_earlier_documents(spark, size):
    assert_equals_brute_force(spark, size)


def test_matches_brute_force_with_many_shards(spark, many_shards):
    assert_equals_brute_force(spark, 10)


def test_reports_duplicate_substring_as_one_maximal_span(spark):
    docs = documents(
        spark, ["a b c d e f g h", "x b c d e f g y a b c", "q r s t q r s t"]
    )
    actual = {
        row.doc_id: (row.removed, row.text)
        for row in remove_repeated_spans(docs, 4).collect()
    }
    assert actual[1] == ([(1, 7)], "x y a b c")
    assert actual[2] == ([], "q r s t q r s t")


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []
