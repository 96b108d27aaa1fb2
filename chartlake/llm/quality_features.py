"""Feature extraction for the quality classifier's content and metadata views."""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from chartlake.llm.arrays import distinct_pairs
from chartlake.llm.texts import Words, text_bytes

# Default metadata features: language, source and log2-bucketed length.
PAGE_METADATA = ("lang", "source", "floor(log2(n_chars))")

METADATA_SLOTS = 128

# Classes for the byte histogram. Unlisted bytes fall into an extra catch-all class.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    b".",
    b",;:",
    b"!?",
    b"\"'()-",
    b"|",
    b"#$%&*",
    b"<>[]{}",
)
_BYTE_TO_CLASS = np.full(256, len(_BYTE_CLASSES), np.uint8)
for _number, _members in enumerate(_BYTE_CLASSES):
    _BYTE_TO_CLASS[list(_members)] = _number

# Inclusive lower bounds, in characters, of the word-length bins after the first.
_WORD_LENGTHS = (2, 4, 6, 9, 13, 21)


def extract_content_features(texts: pa.Array) -> np.ndarray:
    """Return one row of byte-class, word-length and repetition features for each full text.

    Each feature is the square root of a proportion, so it does not scale with text length. A text
    with no words produces an all-zero row.
    """
    n_texts = len(texts)
    raw_bytes = text_bytes(texts)
    words = Words.of(texts)
    codes = words.codes.values
    row_indices = words.codes.owners

    def compute_frequencies(
        row_indices: np.ndarray, bins: np.ndarray, n_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            row_indices * n_bins + bins, minlength=n_texts * n_bins
        ).reshape(n_texts, n_bins)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    def compute_duplicate_ngram_ratio(n: int) -> np.ndarray:
        """Return the fraction of each text's word n-grams that occurred earlier in that text."""
        starts = words.window_starts(n)
        hashes = np.zeros(len(starts), np.int64)
        for offset in range(n):
            hashes = (hashes + codes[starts + offset]) * 0x5851F42D4C957F2D
        distinct_ngram_rows, _ = distinct_pairs(
            row_indices[starts], hashes >> 33 & 0x7FFFFFFF
        )
        totals = np.maximum(words.codes.lengths - n + 1, 0)
        return (
            totals - np.bincount(distinct_ngram_rows, minlength=n_texts)
        ) / np.maximum(totals, 1)

    length_bins = np.searchsorted(
        _WORD_LENGTHS, pc.utf8_length(words.vocabulary).to_numpy(), "right"
    )
    bigram_starts = words.window_starts(2)
    features = np.column_stack(
        [
            compute_frequencies(
                raw_bytes.owners,
                _BYTE_TO_CLASS[raw_bytes.values],
                len(_BYTE_CLASSES) + 1,
            ),
            compute_frequencies(
                row_indices, length_bins[codes], len(_WORD_LENGTHS) + 1
            ),
            compute_frequencies(
                row_indices[bigram_starts],
                codes[bigram_starts] == codes[bigram_starts + 1],
                2,
            )[:, 1],
            *(compute_duplicate_ngram_ratio(n) for n in (1, 2, 4)),
        ]
    )
    return (np.sqrt(features) * (words.codes.lengths > 0)[:, None]).astype(np.float32)


def stored_features(rows: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a 2D NumPy array."""
    values = rows.flatten().to_numpy()
    return values.reshape(len(rows), len(values) // max(len(rows), 1))


def hash_metadata_fields(fields: Sequence[str]) -> Column:
    """Map each field's value to a feature index (slot) using the hashing trick."""
    hashes = (
        F.xxhash64(F.lit(field), F.expr(field).cast("string")) for field in fields
    )
    return F.array(*(F.pmod(value, F.lit(METADATA_SLOTS)) for value in hashes)).cast(
        "array<int>"
    )


def metadata_features(slots: pa.Array) -> np.ndarray:
    features = np.zeros((len(slots), METADATA_SLOTS), np.float32)
    np.put_along_axis(features, stored_features(slots), 1, axis=1)
    return features
