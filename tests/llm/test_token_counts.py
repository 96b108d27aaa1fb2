"""Test token attribution against reference offsets from Hugging Face Tokenizers."""

from random import Random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chartlake.llm import queries
from chartlake.llm.tables import read_table
from chartlake.llm.token_counts import ALLOCATION_RULES, count_tokens
from chartlake.operators.frames import literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    tokenizer_file,
    with_conflicting_columns,
)
from tests.support import values


@pytest.fixture(scope="module")
def tokenizer():
    reference_tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    reference_tokenizer.post_processor, reference_tokenizer.encode_special_tokens = (
        None,
        True,
    )
    return reference_tokenizer


@pytest.fixture(scope="module")
def ranks():
    return tokenizer_file("byte_bpe_50k.tiktoken")


def brute_force(token_spans, sections, rule):
    counts = [[0, 0] for _ in sections]
    for start, end in token_spans:
        candidates = []
        for index, (_, section_start, section_end) in enumerate(sections):
            overlap_start = max(start, section_start)
            overlap_end = min(end, section_end)
            sort_key = {
                "largest": overlap_start - overlap_end,
                "first": overlap_start,
                "last": -overlap_end,
            }[rule]
            candidates += [
                (sort_key, index, (overlap_start, overlap_end) != (start, end))
            ] * (overlap_start < overlap_end)
        if candidates:
            _, index, crosses_boundary = min(candidates)
            counts[index] = [counts[index][0] + 1, counts[index][1] + crosses_boundary]
    return counts


def sections_table(spark, rows):
    schema = {
        "text": "string",
        "parts": "array<struct<name: string, start: int, end: int>>",
    }
    return literal_table(spark, schema, rows)


@pytest.mark.parametrize("rule", ALLOCATION_RULES)
def test_assigns_tokens_to_sections_by_allocation_rule(spark, tokenizer, ranks, rule):
    rng, rows = Random(1), []
    for _ in range(100):
        text = " ".join(
            [
                *random_words(rng, 9),
                "😀é日本\n\n",
                "<|endoftext|>",
                *random_words(rng, 3),
            ]
        )
        boundaries = sorted(rng.choices(range(-3, len(text) + 3), k=9))
        sections = [
            ("f", start, end + rng.choice([0, 0, -2, 4]))
            for start, end in zip(boundaries, boundaries[1:])
        ]
        rows.append((text, rng.sample(sections, len(sections))))
    for row in count_tokens(
        sections_table(spark, rows), ranks, F.col("parts"), rule
    ).collect():
        token_spans = tokenizer.encode(row.text).offsets
        expected = brute_force(token_spans, row.parts, rule)
        assert [
            [section.n_tokens, section.n_crossing] for section in row.sections
        ] == expected
        assert (
            row.n_tokens
            == len(token_spans)
            == row.n_outside + sum(count for count, _ in expected)
        )


def test_line_sections_cover_edge_case_texts_exactly(spark, tokenizer, ranks):
    texts = [*EDGE_CASE_TEXTS, "Title\n\nbody é\n", "\n", (None, "a\nb")] * 2
    rows = count_tokens(
        with_conflicting_columns(documents(spark, texts)), ranks
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = row.text or ""
        assert "".join(text[line.start : line.end] for line in row.sections) == text
        assert all((line.name == "lead") == (line.start == 0) for line in row.sections)
        total = sum(line.n_tokens for line in row.sections)
        assert (row.n_tokens, row.n_outside) == (total, 0) and total == len(
            tokenizer.encode(text)
        )


def test_assigns_no_tokens_for_null_sections_or_empty_input(spark, ranks):
    rows = [
        ("a b", None),
        ("a b", [None, (None, None, 2), ("x", 2, 1)]),
        (None, [("x", 0, 5)]),
    ]
    counts_df = count_tokens(sections_table(spark, rows), ranks, F.col("parts"))
    assert values(counts_df, "n_outside", "sections.n_tokens") == [
        (0, [0]),
        (2, [0, 0, 0]),
        (2, []),
    ]
    assert count_tokens(documents(spark, []), ranks).collect() == []


def test_lead_and_body_counts_sum_to_total_on_sample_data(spark, tokenizer, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = values(read_table(spark, data_dir, "documents"), "doc_id", "text")
    counts_df = queries.section_token_counts(spark, data_dir)
    expected = [(id, len(tokenizer.encode(text))) for id, text in texts]
    assert values(counts_df, "doc_id", F.expr("n_lead + n_body")) == expected
