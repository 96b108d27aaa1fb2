"""Per-document word shingle sets, pruned to the shingles that may occur in other documents."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from chartlake.llm.arrays import (
    RaggedArray,
    distinct_pairs,
    lengths_to_offsets,
    concat_ranges,
)
from chartlake.llm.shards import ShardResponse, KeyGroups, Shard, ShardedCorpus
from chartlake.llm.texts import RollingHash, Words


def build_shingle_sets(
    docs: DataFrame, shingle_size: int, threshold_pct: int, max_scan_length: int
) -> DataFrame:
    """Return the ``doc_id``, a unique ``row`` number and the shingle set ``size`` per input row.

    A shingle unique to one document cannot contribute to an intersection, so a document must share
    at least ``threshold_pct`` percent of its shingles to reach that similarity. These columns are
    populated only for such candidates:

    - ``digest``: a 128-bit fingerprint of the full set;
    - ``shingles``: the 64-bit hashes of the shared shingles, by ascending document frequency;
    - ``scan_cost``: the total length of the posting lists for the set's prefix, capped at
      ``max_scan_length`` per list.
    """
    corpus = ShardedCorpus(docs)
    shingler = _Shingler(
        shingle_size, threshold_pct, max_scan_length, corpus.short_key_mask
    )
    frequencies = corpus.tally(shingler.count, ["counts"], _count_other_docs)
    schema = (
        "doc_id bigint, row bigint, size bigint, "
        "digest binary, shingles array<bigint>, scan_cost bigint"
    )
    return corpus.map(shingler.describe, schema, frequencies)


def _count_other_docs(keys: KeyGroups, counts: np.ndarray) -> np.ndarray:
    """Count the other documents that contain each shingle."""
    return keys.reduce(np.add, counts) - 1


@dataclass(frozen=True)
class _Shingler:
    """Builds shingles and counts them by truncated hash. Collisions can only inflate a count."""

    words: int
    percent: int
    longest_scan: int
    key_mask: np.uint64

    def count(self, shard: Shard) -> tuple:
        hashes, sets = self._sets(shard)
        return hashes & self.key_mask, np.bincount(sets.values, minlength=len(hashes))

    def describe(self, shard: Shard, response: ShardResponse) -> tuple:
        hashes, sets = self._sets(shard)
        other_doc_counts = response.for_keys(len(hashes))
        sizes = sets.lengths
        doc_indices = sets.owners
        is_shared = (other_doc_counts > 0)[sets.values]
        overlap_slack = sets.sums(is_shared) - (self.percent * sizes + 99) // 100
        is_candidate = shard.has_id & (sizes > 0) & (overlap_slack >= 0)

        keep_mask = is_shared & is_candidate[doc_indices]
        doc_indices = doc_indices[keep_mask]
        codes = sets.values[keep_mask]
        sorted_sets = RaggedArray.grouped(
            doc_indices,
            codes[np.lexsort((other_doc_counts[codes], doc_indices))],
            len(sizes),
        )
        cumulative_costs = lengths_to_offsets(
            np.minimum(other_doc_counts[sorted_sets.values], self.longest_scan)
        )
        starts = sorted_sets.offsets[:-1]
        digests = [
            (
                xxhash.xxh3_128_digest(hashes[sets.at(row)].astype("<u8"))
                if eligible
                else None
            )
            for row, eligible in enumerate(is_candidate)
        ]
        return (
            shard.id_column,
            (shard.number << 32) + np.arange(len(sizes)),
            sizes,
            digests,
            pa.ListArray.from_arrays(
                sorted_sets.offsets, hashes[sorted_sets.values].view(np.int64)
            ),
            cumulative_costs[starts + (overlap_slack + 1) * is_candidate]
            - cumulative_costs[starts],
        )

    def _sets(self, shard: Shard) -> tuple[np.ndarray, RaggedArray]:
        """Return the distinct shingle hashes and each document's indices into them, ascending."""
        words = Words.of(pc.ascii_lower(shard.texts))
        lengths = words.codes.lengths
        widths = np.minimum(lengths, self.words)
        counts = np.where(lengths > 0, lengths - widths + 1, 0)
        starts = concat_ranges(words.codes.offsets[:-1], counts)
        shingles = RollingHash(words)(starts, np.repeat(widths, counts))
        hashes, codes = np.unique(shingles, return_inverse=True)
        doc_indices, codes = distinct_pairs(
            np.repeat(np.arange(len(counts)), counts), codes
        )
        return hashes, RaggedArray.grouped(doc_indices, codes, len(counts))
