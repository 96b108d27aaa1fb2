"""Test token pieces against the reference tokenizer, and bin packing against the exact optimum."""

import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chartlake.llm import packing, queries
from chartlake.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    lower_bound,
    pack,
)
from chartlake.llm.pieces import _Encoder, tokenize_into_pieces
from chartlake.llm.tables import read_table
from chartlake.operators.frames import literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    tokenizer_file,
    with_conflicting_columns,
)
from tests.support import values


def min_bin_count(lengths, capacity, bin_loads=()):
    if not lengths:
        return len(bin_loads)
    first, *rest = lengths
    candidates = {
        (*bin_loads[:n], load + first, *bin_loads[n + 1 :])
        for n, load in enumerate((*bin_loads, 0))
    }
    return min(
        min_bin_count(rest, capacity, bins)
        for bins in candidates
        if max(bins) <= capacity
    )


def count_valid_bins(placements, capacity):
    """Assert that (bin, offset, length) placements have no gaps or overflow; return the bin count."""
    bin_loads = defaultdict(int)
    for bin_id, offset, length in sorted(placements):
        assert offset == bin_loads[bin_id]
        bin_loads[bin_id] += length
    assert max(bin_loads.values()) <= capacity
    return len(bin_loads)


def expected_pieces(rows, max_length):
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(token_ids), max_length)):
            piece_tokens = token_ids[start : start + max_length]
            yield doc_id, piece, start, len(piece_tokens), piece_tokens.tobytes()


def lengths_table(spark, lengths):
    return literal_table(spark, {"length": "int"}, [(length,) for length in lengths])


@settings(deadline=None, database=None)
@given(
    st.integers(1, 24).flatmap(
        lambda c: st.lists(st.integers(1, c), min_size=2, max_size=8)
    )
)
def test_optimum_is_between_lower_bound_and_best_fit(sizes):
    *lengths, capacity = sorted(sizes)
    bins, offsets = best_fit_decreasing(np.array(lengths), capacity)
    num_bins = count_valid_bins(zip(bins, offsets, lengths, strict=True), capacity)
    bound = lower_bound(*np.unique(lengths, return_counts=True), capacity)
    assert (
        sum(lengths) / capacity <= bound <= min_bin_count(lengths, capacity) <= num_bins
    )


@pytest.mark.parametrize(
    ("lengths", "bound"), [([51] * 10, 10), ([34] * 10, 5), ([70] * 4 + [31] * 6, 6)]
)
def test_lower_bound_is_tighter_than_volume_bound(lengths, bound):
    assert lower_bound(*np.unique(lengths, return_counts=True), 100) == bound


@pytest.mark.parametrize("by_word", [False, True])
def test_pieces_match_full_text_tokenization(spark, by_word):
    texts = [
        *EDGE_CASE_TEXTS,
        "It's ΟΔΟΣ <|endoftext|>we'll\x1cgo\x85on 123",
        "two words",
    ]
    rows = [*enumerate(texts), (8, "two words"), (None, "no id")]
    tokenizer_path = tokenizer_file("word_bpe_49k.json")
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(documents(spark, rows)),
        tokenizer_path,
        1,
        3000,
        by_word,
    )
    assert Counter(values(pieces_df)) == Counter(expected_pieces(rows, 3000))


def test_words_are_reencoded_after_cache_collision_or_eviction(monkeypatch):
    monkeypatch.setattr("chartlake.llm.pieces.REMEMBERED_WORDS", 16)
    monkeypatch.setattr("chartlake.llm.pieces.REMEMBERED_IDS", 60)
    encoder = _Encoder(tokenizer_file("word_bpe_49k.json"))
    rng = Random(1)
    for count in [*range(12), 100, *range(12)]:
        texts = pa.array([" ".join(random_words(rng, count))] * 2)
        assert encoder.by_word(texts) == encoder.by_text(texts)


def test_cross_partition_exchanges_reduce_bin_count(spark, monkeypatch):
    monkeypatch.setattr(packing, "PARTITION_PIECES", 40)
    lengths = Random(1).sample([60, 40, 75, 25] * 100, 400)
    baseline = pack(lengths_table(spark, lengths), 100, max_exchanges=0)
    with_exchanges = pack(lengths_table(spark, lengths), 100)
    bins_before, bins_after = (
        count_valid_bins(values(result.pieces, "sequence_id", "offset", "length"), 100)
        for result in (baseline, with_exchanges)
    )
    assert (baseline.bins, with_exchanges.bins, with_exchanges.lower_bound) == (
        bins_before,
        bins_after,
        200,
    )
    assert bins_after <= 203 < bins_before
    assert sum(bins for _, _, bins, _ in values(baseline.certificates)) == bins_before
    assert all(
        bound <= bins for _, _, bins, bound in values(with_exchanges.certificates)
    )


def test_rows_with_invalid_lengths_are_kept_but_unassigned(spark):
    input_df = with_conflicting_columns(
        lengths_table(spark, [None, 0, -1, 11, 10, 5, 5])
    )
    packed_df = pack(input_df, 10).pieces
    assert packed_df.columns == input_df.columns
    assert values(packed_df.filter("sequence_id IS NULL"), "length") == [
        (-1,),
        (0,),
        (11,),
        (None,),
    ]
    assert values(packed_df.filter("offset >= 0"), "length", "offset") == [
        (5, 0),
        (5, 5),
        (10, 0),
    ]


def test_assembled_sequences_contain_pieces_in_order(spark):
    rows = list(enumerate(["one two three four five six", "seven", None]))
    pieces_df = tokenize_into_pieces(
        documents(spark, rows), tokenizer_file("word_bpe_49k.json"), 1, 4
    )
    sequences = assemble_sequences(pack(pieces_df, 4).pieces).collect()
    actual = {
        (piece.doc_id, piece.piece): bytes(
            row.ids[4 * piece.offset :][: 4 * piece.length]
        )
        for row in sequences
        for piece in row.pieces
    }
    assert len(sequences) == 3
    assert actual == {
        (doc_id, piece): token_ids
        for doc_id, piece, _, _, token_ids in expected_pieces(rows, 4)
    }


def test_empty_input_produces_no_sequences(spark):
    assert queries.packing_plan(documents(spark, [])).collect() == []


def test_sample_is_packed_within_one_sequence_of_volume_bound(spark, sample_dir):
    plan = values(queries.best_fit_packing(spark, sample_dir))
    rows = values(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    expected = [
        (*piece, zlib.crc32(token_ids))
        for *piece, token_ids in expected_pieces(rows, 4096)
    ]
    assert [row[:5] for row in plan] == expected
    num_bins = count_valid_bins([(*row[5:], row[3]) for row in plan], 4096)
    assert num_bins < sum(row[3] for row in plan) / 4096 + 2
