"""Benchmark contamination detection using exact word-level Wu-Manber matching.

Documents are scanned in place without a shuffle. A benchmark that is too large to broadcast at
once is searched in chunks, and the matches are joined back to the documents.
"""

import math
import string
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.llm.arrays import (
    RaggedArray,
    intervals_to_mask,
    distinct_pairs,
    mask_to_spans,
)
from chartlake.llm.texts import (
    SPANS_TYPE,
    Words,
    map_text_batches,
    text_bytes,
    sanitize_text,
)
from chartlake.llm.wu_manber import PatternSet, extract_windows
from chartlake.operators.frames import unique_column_name, union_all, expand_struct
from chartlake.operators.skew import salted_join
from chartlake.sources.scratch import materialize

# Approximate amount of benchmark text indexed per broadcast. For prose, the index is about
# 6 times the size of the text.
PART_BYTES = 12 * 1024 * 1024

_CONTAMINATION_SCHEMA = f"n_words bigint, hit_spans {SPANS_TYPE}, items array<string>"

# Lowercase A-Z and replace all non-alphanumeric ASCII characters with spaces.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


def mark_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, ngram_size: int = 13, percent: int = 5
) -> DataFrame:
    """Add ``n_words``, ``hit_spans``, ``items``, ``n_hit`` and ``contaminated`` to each row.

    Words are runs of ASCII digits, case-insensitive ASCII letters and non-ASCII characters. The
    patterns are all n-grams of ``ngram_size`` words in a benchmark item's ``text``; a shorter item
    is a single pattern. Every word inside a match is a hit. ``items`` lists the ``item_id`` of each
    matched item, as sorted strings. A document is contaminated if it has at least one hit and at
    least ``percent`` percent of its words are hits.

    Null or empty text has no words, in both documents and items. Duplicate items count once, and an
    item with a null id produces hits but is not listed. Each document row is evaluated independently.
    Input columns are preserved, except that any named like the five output columns are overwritten.
    """
    if ngram_size < 1:
        raise ValueError("a window has at least one word")
    items_df = benchmark_df.select(
        F.col("item_id").cast("string"), sanitize_text().alias("text")
    ).distinct()
    (total_bytes,) = items_df.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()
    parts = math.ceil((total_bytes or 1) / PART_BYTES)
    if parts == 1:
        scanned_df = expand_struct(
            docs_df, _scan_texts(_broadcast_benchmark_index(items_df, ngram_size))
        )
    else:
        scanned_df = _search_in_chunks(
            docs_df, materialize(items_df), ngram_size, parts
        )

    hit_count = F.expr(
        "aggregate(hit_spans, 0L, (n, span) -> n + span['end'] - span['start'])"
    )
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= percent * F.col("n_words")
    )
    return scanned_df.withColumn("n_hit", hit_count).withColumn(
        "contaminated", is_contaminated
    )


def _broadcast_benchmark_index(items_df: DataFrame, ngram_size: int) -> Broadcast:
    return items_df.sparkSession.sparkContext.broadcast(
        _BenchmarkIndex(items_df.toArrow(), ngram_size)
    )


def _scan_texts(index: Broadcast) -> Column:
    return map_text_batches(
        lambda texts: index.value.scan(texts), _CONTAMINATION_SCHEMA
    )


def _search_in_chunks(
    docs_df: DataFrame, items_df: DataFrame, ngram_size: int, parts: int
) -> DataFrame:
    join_key = unique_column_name("text_key", docs_df)
    hits_col = unique_column_name("found", docs_df)
    keyed_df = docs_df.withColumn(join_key, F.sha2(sanitize_text(), 256))
    hit_dfs = []
    for chunk_id in range(parts):
        chunk_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == chunk_id
        )
        index = _broadcast_benchmark_index(chunk_df, ngram_size)
        scanned_df = keyed_df.select(
            join_key, _scan_texts(index).alias(hits_col)
        ).select(join_key, f"{hits_col}.*")
        hit_dfs.append(
            materialize(scanned_df.filter(F.size("hit_spans") > 0).distinct())
        )
        index.destroy()

    spans = F.sort_array(F.flatten(F.collect_list("hit_spans")))
    item_ids = F.sort_array(F.array_distinct(F.flatten(F.collect_list("items"))))
    merged_hits = F.struct(
        _merge_spans(spans).alias("hit_spans"), item_ids.alias("items")
    )
    hits_by_key_df = (
        union_all(hit_dfs).groupBy(join_key).agg(merged_hits.alias(hits_col))
    )
    joined_df = salted_join(keyed_df, hits_by_key_df, [join_key], "left")
    defaults_df = expand_struct(
        joined_df,
        _scan_texts(_broadcast_benchmark_index(items_df.limit(0), ngram_size)),
    )
    coalesced_cols = {
        name: F.coalesce(F.col(hits_col)[name], name) for name in ("hit_spans", "items")
    }
    return defaults_df.withColumns(coalesced_cols).drop(join_key, hits_col)


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans in a sorted array."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = last.withField("end", F.greatest(last["end"], span["end"]))
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended)
        return F.when(span["start"] <= last["end"], merged).otherwise(
            F.array_append(acc, span)
        )

    return F.aggregate(spans, F.array().cast(SPANS_TYPE), merge_span)


class _BenchmarkIndex:
    """An index of benchmark n-grams, encoded with the benchmark's own vocabulary."""

    def __init__(self, items: pa.Table, ngram_size: int):
        words = _split_normalized_words(items["text"].combine_chunks())
        self._vocabulary = words.vocabulary
        self._item_ids = items["item_id"].to_pylist()
        self._sets: list[tuple[PatternSet, RaggedArray]] = []
        lengths = np.minimum(words.codes.lengths, ngram_size)
        item_indices = words.codes.owners
        for length in np.unique(lengths[lengths > 0]):
            starts = words.window_starts(length, lengths == length)
            unique_indices, pattern_ids = _factorize_rows(
                extract_windows(words.codes.values, starts, length)
            )
            postings = RaggedArray.grouped(
                *distinct_pairs(pattern_ids, item_indices[starts]), len(unique_indices)
            )
            postings = RaggedArray(*(array.astype(np.int32) for array in postings))
            self._sets.append(
                (
                    PatternSet(words.codes.values, starts[unique_indices], length),
                    postings,
                )
            )

    def scan(self, texts: pa.Array) -> tuple:
        words = _split_normalized_words(texts)
        vocab_mapping = pc.index_in(words.vocabulary, self._vocabulary).fill_null(
            len(self._vocabulary)
        )
        word_ids = vocab_mapping.to_numpy()[words.codes.values]
        offsets = words.codes.offsets
        is_hit = np.zeros(len(words), bool)
        items_by_doc = defaultdict(set)
        for patterns, postings in self._sets:
            starts, pattern_ids = patterns.find(word_ids)
            doc_indices = np.searchsorted(offsets, starts, side="right") - 1
            in_bounds = starts + patterns.length <= offsets[doc_indices + 1]
            is_hit |= intervals_to_mask(
                starts[in_bounds], starts[in_bounds] + patterns.length, len(words)
            )
            for doc, pattern in zip(
                *distinct_pairs(doc_indices[in_bounds], pattern_ids[in_bounds]),
                strict=True,
            ):
                items_by_doc[doc].update(
                    self._item_ids[item] for item in postings.at(pattern)
                )
        item_ids = [
            sorted(items_by_doc.get(doc, set()) - {None}) for doc in range(len(texts))
        ]
        return words.codes.lengths, mask_to_spans(is_hit, offsets), item_ids


def _factorize_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct row and the inverse index of every input row."""
    as_bytes = rows.view(f"V{rows[0].nbytes}").ravel()
    return np.unique(as_bytes, return_index=True, return_inverse=True)[1:]


def _split_normalized_words(texts: pa.Array) -> Words:
    offsets, values = text_bytes(texts)
    normalized = pa.py_buffer(values.tobytes().translate(_NORMALIZATION_TABLE))
    return Words.of(
        pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), normalized)
    )
