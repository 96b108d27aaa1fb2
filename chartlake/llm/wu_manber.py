"""Wu-Manber multi-pattern search, from "A fast algorithm for multi-pattern searching" (1994).

Symbols are word IDs. The text is split into lanes whose cursors advance in one vectorized step.
"""

import numpy as np

from chartlake.llm.arrays import concat_ranges

# A lower load factor allows longer skips, so the shift table is kept sparse up to about this size.
_CHEAP_SLOTS = 4_000_000

_LANE_SYMBOLS = 512
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def extract_windows(symbols: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return one row of ``length`` consecutive symbols for each start offset."""
    return np.column_stack([symbols[starts + offset] for offset in range(length)])


class PatternSet:
    """Distinct, equal-length patterns, where pattern ``i`` begins at ``symbols[starts[i]]``.

    Overlapping patterns share their symbols to save memory. A shift can never exceed the length
    of the shortest pattern, so each pattern length uses a separate set.
    """

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, length: int):
        self.length = length
        self._symbols = symbols
        self._starts = starts.astype(np.int32)
        self._block = min(length, 3 if length > 6 else 2)
        patterns = extract_windows(symbols, starts, length)
        num_slots = min(4 * patterns.size, max(_CHEAP_SLOTS, 8 * len(symbols)))
        self._slot_bits = max(10, num_slots.bit_length())

        # Shift table: for the block ending at the cursor, advance to align with its rightmost
        # occurrence in any pattern, or skip past the block if no pattern contains it.
        max_shift = self.length - self._block + 1
        self._shifts = np.full(
            2**self._slot_bits, max_shift, np.min_scalar_type(max_shift)
        )
        for start in range(max_shift):
            blocks = patterns[:, start : start + self._block]
            self._shifts[self._slots(blocks)] = max_shift - 1 - start

        keys = self._bucket_keys(patterns)
        self._bucketed = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._bucketed]

    def find(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern ID of every match, including overlapping ones."""
        starts = self._stops(symbols) - self.length
        windows = extract_windows(symbols, starts, self.length)
        keys = self._bucket_keys(windows)
        key_starts = np.searchsorted(self._keys, keys)
        counts = np.searchsorted(self._keys, keys, side="right") - key_starts
        window_indices = np.repeat(np.arange(len(starts)), counts)
        pattern_ids = self._bucketed[concat_ranges(key_starts, counts)]
        expected = extract_windows(
            self._symbols, self._starts[pattern_ids], self.length
        )
        is_match = (windows[window_indices] == expected).all(axis=1)
        return starts[window_indices[is_match]], pattern_ids[is_match]

    def _stops(self, symbols: np.ndarray) -> np.ndarray:
        """Return the exclusive end offsets of candidate matches, where the shift is zero."""
        cursors = np.arange(self.length, len(symbols) + 1, _LANE_SYMBOLS)
        limits = np.minimum(cursors + _LANE_SYMBOLS, len(symbols) + 1)
        candidate_ends = [cursors[:0]]
        while len(cursors):
            blocks = symbols[cursors[:, None] + np.arange(-self._block, 0)]
            shifts = self._shifts[self._slots(blocks)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidate_ends)

    def _slots(self, blocks: np.ndarray) -> np.ndarray:
        return _hash_rows(blocks) >> np.uint64(64 - self._slot_bits)

    def _bucket_keys(self, windows: np.ndarray) -> np.ndarray:
        """Build keys that bucket by suffix block and sort by prefix hash within each bucket."""
        prefix_hashes = _hash_rows(windows[:, : -self._block]) >> np.uint64(32)
        return self._slots(windows[:, -self._block :]) << np.uint64(32) | prefix_hashes


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        hashes = (hashes + column.astype(np.uint64)) * _MULTIPLIER
    return hashes
