"""Ragged arrays: variable-length lists stored as flat NumPy arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa


class RaggedArray(NamedTuple):
    """Variable-length lists, where list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    offsets: np.ndarray
    values: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> RaggedArray:
        lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
        return cls(
            lengths_to_offsets(lists.value_lengths().to_numpy()),
            lists.flatten().to_numpy(),
        )

    @classmethod
    def grouped(
        cls, list_indices: np.ndarray, values: np.ndarray, num_lists: int
    ) -> RaggedArray:
        """Build ``num_lists`` lists from values that are already sorted by list index."""
        return cls(
            lengths_to_offsets(np.bincount(list_indices, minlength=num_lists)), values
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def at(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def take(self, indices: np.ndarray) -> RaggedArray:
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return RaggedArray(
            lengths_to_offsets(lengths), self.values[concat_ranges(starts, lengths)]
        )

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum the integer weights of the values in each list."""
        return np.diff(lengths_to_offsets(weights)[self.offsets])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading 0."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(sorted_values))


def distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct pairs from two arrays of integers in [0, 2**31), sorted ascending."""
    packed = np.sort(first.astype(np.int64) << 32 | second)
    packed = packed[runs(packed)[0]]
    return packed >> 32, packed & 0xFFFFFFFF


def intervals_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside any of the half-open intervals."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def mask_to_spans(mask: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Return each list's maximal runs of true values as ``start`` and exclusive ``end``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
    span_offsets = np.searchsorted(starts, offsets)
    list_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - list_starts, ends - list_starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(span_offsets, spans)
