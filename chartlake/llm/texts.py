"""Utilities for processing text in size-bounded batches and dictionary-encoding words."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartlake.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges, runs

# Approximate batch size in bytes. A text is never split across batches.
SLICE_BYTES = 2 * 1024 * 1024

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

# Odd multiplier for polynomial hashes modulo 2**64: the fractional part of the golden ratio.
_HASH_BASE = 0x9E3779B97F4A7C15


def sanitize_text(text: Column | str = "text") -> Column:
    """Normalize text for all operators: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_text_batches(
    func: Callable[..., Sequence], ddl: str, *extra_columns: Column
) -> Column:
    """Apply ``func`` to batches of the ``text`` column and return a struct with schema ``ddl``.

    ``func`` receives one Arrow array for the texts and one for each of ``extra_columns``, and
    returns one array per field. All other columns stay in the JVM.
    """
    schema = ddl_to_arrow_schema(ddl)

    def apply_in_batches(*columns: pa.Array) -> pa.Array:
        byte_offsets = lengths_to_offsets(pc.binary_length(columns[0]).to_numpy())[:-1]
        batches = [
            pa.record_batch(
                list(func(*(c.slice(*run) for c in columns))), schema=schema
            )
            for run in zip(*runs(byte_offsets // SLICE_BYTES), strict=True)
        ]
        pa.default_memory_pool().release_unused()
        return pa.Table.from_batches(batches, schema).to_struct_array().combine_chunks()

    # Mark the UDF nondeterministic so Spark does not duplicate it in every filter on its result.
    return F.arrow_udf(apply_in_batches, ddl).asNondeterministic()(
        sanitize_text(), *extra_columns
    )


def find_matching_texts(texts: pa.Array, pattern: str) -> list[tuple[int, str]]:
    """Return ``(index, text)`` for each text containing an RE2 match. Runs in linear time."""
    indices = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
    return list(zip(indices.to_pylist(), texts.take(indices).to_pylist(), strict=True))


def text_bytes(texts: pa.Array) -> RaggedArray:
    """Return a zero-copy view of each text's UTF-8 bytes."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return RaggedArray(offsets - offsets[0], values)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch: each text's ``codes`` index a shared ``vocabulary``.

    Positions are word offsets from the start of the first text.
    """

    codes: RaggedArray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split texts on ASCII whitespace."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
        empty_indices = np.flatnonzero(
            codes == pc.index(encoded.dictionary, "").as_py()
        )
        offsets -= np.searchsorted(empty_indices, offsets)
        return cls(
            RaggedArray(offsets, np.delete(codes, empty_indices)), encoded.dictionary
        )

    def __len__(self) -> int:
        return len(self.codes.values)

    @cached_property
    def spellings(self) -> np.ndarray:
        """The vocabulary as ``bytes`` objects."""
        return self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word in the vocabulary."""
        digests = map(xxhash.xxh3_64_intdigest, self.spellings, repeat(seed))
        return np.fromiter(digests, np.uint64, len(self.spellings))

    def window_starts(
        self, length: int, text_mask: np.ndarray | bool = True
    ) -> np.ndarray:
        """Return the start of each ``length``-word n-gram within each text in ``text_mask``."""
        counts = np.maximum(self.codes.lengths - length + 1, 0) * text_mask
        return concat_ranges(self.codes.offsets[:-1], counts)

    def joined(self, keep_mask: np.ndarray) -> pa.Array:
        """Rebuild each text from the words in ``keep_mask``, separated by single spaces."""
        words = self.vocabulary.take(self.codes.values[keep_mask]).cast(pa.string())
        word_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(keep_mask)[self.codes.offsets], words
        )
        return pc.binary_join(word_lists, " ")


class RollingHash:
    """Computes the 64-bit hash of any word span in constant time. Seeds give independent hashes."""

    def __init__(self, words: Words, seed: int = 0):
        powers = np.cumprod(np.full(len(words), _HASH_BASE, np.uint64))
        self._inverses = np.cumprod(
            np.full(len(words), pow(_HASH_BASE, -1, 2**64), np.uint64)
        )
        self._totals = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words.hashes(seed)[words.codes.values] * powers, out=self._totals[1:])

    def __call__(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return (self._totals[starts + lengths] - self._totals[starts]) * self._inverses[
            starts
        ]
