"""Per-section token counts that add up to the document total.

Encoding each section separately gives different tokens from those the model will see. Instead, each
text is encoded once, every token is mapped to its character span, and the spans are interval-joined
to the sections. Both sides of the join are in the same row, so no shuffle is needed.
"""

import base64
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame

from chartlake.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges, runs
from chartlake.llm.texts import map_text_batches, text_bytes
from chartlake.operators.frames import expand_struct

# Pre-tokenization regex used by GPT-2-style byte-level BPE tokenizers.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"""
)

ALLOCATION_RULES = ("largest", "first", "last")

_SECTION_SCHEMA = "name: string, start: bigint, end: bigint"
_COUNTS_SCHEMA = (
    "n_tokens bigint, n_outside bigint, "
    f"sections array<struct<{_SECTION_SCHEMA}, n_tokens: bigint, n_crossing: bigint>>"
)


def count_tokens(
    docs: DataFrame,
    ranks_path: str,
    sections: Column | None = None,
    rule: str = "largest",
    split_pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Add token counts: ``n_tokens`` (total), ``sections`` (per section), ``n_outside`` (the rest).

    ``sections`` is an array of (name, start, exclusive end) structs, with offsets in code points.
    By default each line, including its line break, is a section: the first is named "lead" and the
    others "body". The tiktoken rank file at ``ranks_path`` must be readable by every executor.

    Each token is assigned to at most one section. If it overlaps several, ``rule`` selects the one
    whose overlap is "largest", starts "first" or ends "last". Ties go to the section listed first.
    Each section reports its own ``n_tokens`` and, as ``n_crossing``, how many of them cross its
    boundaries. Sections may overlap, leave gaps and appear in any order.

    A null or empty text has no tokens and no lines. A null array has no sections. Sections are
    clipped to the text, and a null section or one with a null bound is empty. Rows are processed
    independently. Input columns are preserved unless an output column overwrites them.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"the rule is one of {ALLOCATION_RULES}")

    def count_batch(texts: pa.Array, batch_sections: pa.Array | None = None) -> list:
        lengths = pc.utf8_length(texts).to_numpy()
        text_offsets = lengths_to_offsets(lengths)
        totals, *token_spans = _compute_token_spans(
            texts, *_load_encoding(ranks_path, split_pattern)
        )
        names, starts, ends = (
            _split_line_sections(texts)
            if batch_sections is None
            else _unpack_sections(batch_sections)
        )
        starts = np.clip(starts, 0, lengths[names.owners])
        ends = np.clip(ends, starts, lengths[names.owners])
        base_offsets = text_offsets[names.owners]
        counts, crossing_counts = _allocate_tokens(
            *token_spans, starts + base_offsets, ends + base_offsets, rule
        )
        fields = ["name", "start", "end", "n_tokens", "n_crossing"]
        structs = pa.StructArray.from_arrays(
            [names.values, starts, ends, counts, crossing_counts], fields
        )
        return [
            totals,
            totals - names.sums(counts),
            pa.ListArray.from_arrays(names.offsets, structs),
        ]

    extra_columns = (
        ()
        if sections is None
        else (sections.cast(f"array<struct<{_SECTION_SCHEMA}>>"),)
    )
    return expand_struct(
        docs, map_text_batches(count_batch, _COUNTS_SCHEMA, *extra_columns)
    )


@lru_cache(maxsize=1)
def _load_encoding(path: str, pattern: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """Load the tokenizer and the byte length of each token."""
    entries = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    token_sizes = np.zeros(max(ranks.values()) + 1, np.int32)
    token_sizes[list(ranks.values())] = list(map(len, ranks))
    return (
        tiktoken.Encoding(
            path, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        ),
        token_sizes,
    )


def _compute_token_spans(
    texts: pa.Array, encoding: tiktoken.Encoding, token_sizes: np.ndarray
) -> tuple:
    """Return each text's token count and each token's character span from the batch start."""
    tokens = [
        encoding.encode_to_numpy(text, disallowed_special=())
        for text in texts.to_pylist()
    ]
    byte_offsets = lengths_to_offsets(token_sizes[np.concatenate(tokens)])
    cumulative_chars = np.cumsum(
        text_bytes(texts).values & 0xC0 != 0x80, dtype=np.int32
    )
    starts = cumulative_chars[byte_offsets[:-1]] - 1
    ends = cumulative_chars[byte_offsets[1:] - 1]
    return (
        np.array(list(map(len, tokens))),
        starts.astype(np.int64),
        ends.astype(np.int64),
    )


def _split_line_sections(texts: pa.Array) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    line_lengths = pc.utf8_length(lines.flatten()).to_numpy() + 1
    lengths_by_text = RaggedArray(
        lengths_to_offsets(lines.value_lengths().to_numpy()), line_lengths
    )
    text_indices = lengths_by_text.owners
    line_offsets = lengths_to_offsets(line_lengths)
    starts = line_offsets[:-1] - line_offsets[lengths_by_text.offsets[text_indices]]
    in_bounds = starts < pc.utf8_length(texts).to_numpy()[text_indices]
    names = pc.if_else(starts[in_bounds] == 0, "lead", "body")
    ends = starts + line_lengths
    return (
        RaggedArray.grouped(text_indices[in_bounds], names, len(texts)),
        starts[in_bounds],
        ends[in_bounds],
    )


def _unpack_sections(sections: pa.Array) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
    names, starts, ends = sections.flatten().flatten()
    has_bounds = pc.and_(starts.is_valid(), ends.is_valid())
    starts, ends = (
        pc.if_else(has_bounds, bound, 0).to_numpy() for bound in (starts, ends)
    )
    return (
        RaggedArray(
            lengths_to_offsets(sections.value_lengths().fill_null(0).to_numpy()), names
        ),
        starts,
        ends,
    )


def _allocate_tokens(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rule: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Count the tokens assigned to each section and how many of them cross its boundaries."""
    first_token = np.searchsorted(token_ends, starts, side="right")
    overlap_counts = np.where(
        starts < ends, np.searchsorted(token_starts, ends) - first_token, 0
    )
    section_idx = np.repeat(np.arange(len(starts)), overlap_counts)
    token_idx = concat_ranges(first_token, overlap_counts)
    overlap_starts = np.maximum(token_starts[token_idx], starts[section_idx])
    overlap_ends = np.minimum(token_ends[token_idx], ends[section_idx])

    is_assigned = np.bincount(token_idx)[token_idx] == 1
    ambiguous = np.flatnonzero(~is_assigned)
    low = overlap_starts[ambiguous]
    high = overlap_ends[ambiguous]
    sort_key = {"largest": low - high, "first": low, "last": -high}[rule]
    ranked = ambiguous[np.lexsort((sort_key, token_idx[ambiguous]))]
    is_assigned[ranked[runs(token_idx[ranked])[0]]] = True

    is_crossing = is_assigned & (
        overlap_ends - overlap_starts < (token_ends - token_starts)[token_idx]
    )
    return tuple(
        np.bincount(section_idx[mask], minlength=len(starts))
        for mask in (is_assigned, is_crossing)
    )
