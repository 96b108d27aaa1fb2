"""Cross-document substring deduplication using fixed-block anchors.

1. Split each document into non-overlapping blocks of half the minimum match length. Any repeated
   span contains at least one full block of the earlier document.
2. Probe the block index with every rolling window of that length. Each hit is an anchor.
3. Extend the anchors in both documents to the minimum match length, at every alignment. Group the
   extensions by fingerprint to find the earliest document for each. Hits are never joined
   pairwise, so a span shared by n documents produces O(n) records rather than O(n^2).
4. Merge overlapping confirmed extensions into maximal spans.

Extensions are compared by a 96-bit hash. For 100 TB of text (10**13 words), the probability of any
hash collision is below 0.1%.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from chartlake.llm.arrays import intervals_to_mask, mask_to_spans
from chartlake.llm.shards import ShardResponse, KeyGroups, Shard, ShardedCorpus
from chartlake.llm.texts import SPANS_TYPE, RollingHash, Words


def remove_repeated_spans(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove spans of at least ``min_words`` words that also occur in a document with a lower id.

    Words are split on ASCII whitespace and are not normalized. Matching uses the original input,
    not the text left after removal, and repeats within a single document are kept. Each input row
    produces one row with ``doc_id``, ``n_words``, the ``removed`` word spans and ``text``, which
    is the remaining words joined by single spaces.

    Null or empty text has zero words. Rows with the same id are not deduplicated against each
    other. Rows with a null id are excluded from matching. Other columns are ignored.
    """
    if min_words < 1:
        raise ValueError("a repeat has at least one word")
    corpus = ShardedCorpus(docs)
    finder = _RepeatFinder(min_words, corpus.short_key_mask)
    hits = corpus.tally(finder.probe, ["is_block", "occurrences"], _is_repeated_block)
    repeats = corpus.tally(
        finder.extend, ["checks", "ids"], _has_earlier_occurrence, hits
    )
    schema = f"doc_id bigint, n_words bigint, removed {SPANS_TYPE}, text string"
    return corpus.map(finder.cut, schema, hits, repeats)


def _is_repeated_block(
    keys: KeyGroups, is_block: np.ndarray, occurrences: np.ndarray
) -> np.ndarray:
    """Return whether each window matches an indexed block and occurs more than once."""
    return (keys.reduce(np.maximum, is_block) > 0) & (
        keys.reduce(np.add, occurrences) > 1
    )


def _has_earlier_occurrence(
    keys: KeyGroups, checks: np.ndarray, ids: np.ndarray
) -> np.ndarray:
    """Return whether each extension's key and check bits also occur with a lower document id."""
    group_ids, _ = _factorize_pairs(np.repeat(keys.starts, keys.lengths), checks)
    return _least(group_ids, ids)[group_ids] < ids


@dataclass(frozen=True)
class _RepeatFinder:
    """Per-shard deduplication steps. Cheap intermediate results are recomputed, not stored."""

    min_words: int
    key_mask: np.uint64

    def probe(self, shard: Shard) -> tuple:
        windows = _Windows(shard, self)
        is_block = np.zeros(len(windows.keys), bool)
        is_block[windows.key_of[windows.are_blocks()]] = True
        occurrences = np.bincount(windows.key_of, minlength=len(windows.keys))
        return windows.keys, is_block, np.minimum(occurrences, 2)

    def extend(self, shard: Shard, hits: ShardResponse) -> tuple:
        extensions = _Extensions(shard, self, hits)
        return extensions.keys, extensions.checks, extensions.first_ids

    def cut(self, shard: Shard, hits: ShardResponse, repeats: ShardResponse) -> tuple:
        extensions = _Extensions(shard, self, hits)
        is_cross_shard_repeat = (
            repeats.for_keys(len(extensions.keys))[extensions.key_of] > 0
        )
        starts = extensions.starts[
            is_cross_shard_repeat
            | (extensions.first_ids[extensions.key_of] < extensions.ids)
        ]
        words = extensions.words
        removal_mask = intervals_to_mask(starts, starts + self.min_words, len(words))
        spans = mask_to_spans(removal_mask, words.codes.offsets)
        return shard.id_column, words.codes.lengths, spans, words.joined(~removal_mask)


class _Windows:
    """A shard's block-length rolling windows and their distinct hash keys."""

    def __init__(self, shard: Shard, finder: _RepeatFinder):
        self.length = (finder.min_words + 1) // 2
        self.words = Words.of(shard.texts)
        self.hash = RollingHash(self.words)
        is_eligible = shard.has_id & (self.words.codes.lengths >= finder.min_words)
        self.starts = self.words.window_starts(self.length, is_eligible)
        keys = self.hash(self.starts, self.length) & finder.key_mask
        self.keys, self.key_of = np.unique(keys, return_inverse=True)

    def are_blocks(self) -> np.ndarray:
        codes = self.words.codes
        return (
            self.starts - codes.offsets[codes.owners[self.starts]]
        ) % self.length == 0


class _Extensions:
    """Candidate spans of ``min_words`` words whose first full block could be an anchor."""

    def __init__(self, shard: Shard, finder: _RepeatFinder, hits: ShardResponse):
        windows = _Windows(shard, finder)
        self.words = windows.words
        anchors = windows.starts[(hits.for_keys(len(windows.keys)) > 0)[windows.key_of]]
        is_near_anchor = intervals_to_mask(
            np.maximum(anchors - windows.length + 1, 0), anchors + 1, len(self.words)
        )
        starts = self.words.window_starts(finder.min_words, shard.has_id)
        self.starts = starts[is_near_anchor[starts]]
        self.ids = shard.ids[self.words.codes.owners[self.starts]]

        keys = windows.hash(self.starts, finder.min_words)
        checks = RollingHash(self.words, seed=1)(
            self.starts, finder.min_words
        ) >> np.uint64(32)
        self.key_of, unique_indices = _factorize_pairs(
            np.unique(keys, return_inverse=True)[1], checks
        )
        self.keys = keys[unique_indices]
        self.checks = checks[unique_indices]
        self.first_ids = _least(self.key_of, self.ids)


def _factorize_pairs(
    key_codes: np.ndarray, checks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's group id, assigned in ascending order, and one input index per group."""
    unique_pairs, group_ids = np.unique(
        key_codes << 32 | checks.astype(np.int64), return_inverse=True
    )
    unique_indices = np.zeros(len(unique_pairs), np.int64)
    unique_indices[group_ids] = np.arange(len(group_ids))
    return group_ids, unique_indices


def _least(group_ids: np.ndarray, ids: np.ndarray) -> np.ndarray:
    min_ids = np.full(group_ids.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_ids, group_ids, ids)
    return min_ids
