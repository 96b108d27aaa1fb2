"""Exact, size-aware Jaccard similarity self-join over shingle sets.

Candidates come from prefix filtering. With shingles sorted by ascending frequency, two sets with an
overlap of at least o share one of their first ``size - o + 1`` shingles, and two of their first
``size - o + 2``. A light (small) set enumerates the two-shingle subsets of that prefix, which
unrelated sets rarely share. A heavy (large) set would have too many subsets, so it scans the
inverted lists of single shingles. The size boundary minimizes the estimated cost, as in Deng, Tao
and Li, "Overlap Set Similarity Joins with Theoretical Guarantees" (2018).

Candidate pairs are never materialized as rows. Inverted lists with the same first member form a
group, and groups are split into tiles (pairs of blocks) of bounded size. A task scans one tile's
lists, computes exact overlaps, skips sets that are already connected and returns a spanning forest.
Cross-block tiles are only needed for sets outside a large group's largest component, so a large
cluster of near-duplicates takes linear time.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.llm.arrays import RaggedArray, distinct_pairs
from chartlake.llm.shingles import build_shingle_sets
from chartlake.operators.graphs import connected_components
from chartlake.operators.skew import salted_join
from chartlake.sources.scratch import materialize, materialize_with_shuffle_cleanup

# Target block size within a group, in sets or in shingles, whichever limit is reached first.
BLOCK_SETS = 512
BLOCK_SHINGLES = 1_000_000

# Approximate cost of shuffling one signature, relative to scanning one inverted list entry.
SIGNATURE_COST = 64


def find_near_duplicate_groups(
    docs: DataFrame, words: int = 5, percent: int = 80, boundary: int | None = None
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id`` per row.

    Two documents match if their sets of ``words``-word shingles have a Jaccard similarity of at
    least ``percent`` / 100. ``component_id`` is the smallest id in a connected component of
    matches. Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than
    ``words`` words is a single shingle. Sets of up to ``boundary`` shingles are light. The boundary
    defaults to a cost-based estimate and never affects the result.

    Null or empty texts have no shingles and no matches. Rows with the same id share a component.
    Rows with a null id have no matches and a null component. Other columns are ignored.
    """
    if words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingles need a word, and the similarity lies above 0 and up to 100"
        )
    shingled = materialize_with_shuffle_cleanup(
        build_shingle_sets(docs, words, percent, BLOCK_SETS)
    )
    eligible = shingled.filter(F.col("digest").isNotNull())
    canonical = eligible.groupBy("digest").agg(
        F.min(F.struct("doc_id", "row")).alias("first")
    )
    canonical = materialize(canonical)
    exact_matches = salted_join(
        eligible.select("digest", "doc_id"), canonical, ["digest"]
    )
    distinct_sets = eligible.join(canonical.select("first.row"), "row", "left_semi")

    boundary = (
        choose_size_boundary(distinct_sets, percent) if boundary is None else boundary
    )
    members = _group_members(_generate_signatures(distinct_sets, percent, boundary))
    edges = _scan_tiles(_build_diagonal_tiles(members), eligible, percent)
    components = connected_components(
        edges.union(exact_matches.select("doc_id", "first.doc_id"))
    )

    if not members.filter("blocks > 1").isEmpty():
        tiles = _tiles_across_blocks(members.filter("blocks > 1"), components)
        edges = materialize(_scan_tiles(tiles, eligible, percent))
        if not edges.isEmpty():
            components = connected_components(edges.union(components))

    labels = components.toDF("doc_id", "component_id")
    return salted_join(
        shingled.select("doc_id", "size"), labels, ["doc_id"], "left"
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def choose_size_boundary(sets: DataFrame, percent: int) -> int:
    """Return the maximum light set size that minimizes the estimated join cost."""
    prefix_len = _prefix_length(percent)
    # Four buckets per doubling of the size, so at most 125 rows are collected.
    buckets = (
        sets.groupBy(F.ceil(4 * F.log2("size")))
        .agg(
            F.min("size").alias("size"),
            F.sum(prefix_len * (prefix_len + 1) / 2 * SIGNATURE_COST).alias("light"),
            F.sum(prefix_len * float(SIGNATURE_COST) + F.col("scan_cost")).alias(
                "heavy"
            ),
        )
        .collect()
    )

    def estimate_cost(boundary: int) -> float:
        light_cost = sum(row.light for row in buckets if row.size <= boundary)
        heavy_cost = sum(
            row.heavy for row in buckets if 100 * row.size >= percent * (boundary + 1)
        )
        return light_cost + heavy_cost

    return min([0, *sorted(row.size - 1 for row in buckets)], key=estimate_cost)


def _min_overlap(percent: int) -> Column:
    return F.expr(f"({percent} * size + 99) div 100")


def _prefix_length(percent: int) -> Column:
    """Return the prefix length, excluding unshared shingles, which are rarest and sort first."""
    return F.size("shingles") - _min_overlap(percent) + 1


def _generate_signatures(sets: DataFrame, percent: int, boundary: int) -> DataFrame:
    """Emit shingle pairs for light sets and single shingles for sets that may match a heavy set."""
    prefixes = sets.select(
        "row",
        "doc_id",
        "size",
        _prefix_length(percent).alias("length"),
        F.slice("shingles", 1, _prefix_length(percent) + 1).alias("prefix"),
        F.greatest(F.size("shingles"), F.lit(BLOCK_SHINGLES // BLOCK_SETS)).alias(
            "load"
        ),
    )

    def hash_pairs(shingle: Column, index: Column) -> Column:
        return F.transform(
            F.slice("prefix", 1, index), lambda other: F.xxhash64(other, shingle)
        )

    empty_array = F.array().cast("array<bigint>")
    pairs = F.when(
        F.col("size") <= boundary, F.flatten(F.transform("prefix", hash_pairs))
    )
    needs_singles = (100 * F.col("size") >= percent * (boundary + 1)) | (
        _min_overlap(percent) < 2
    )
    singles = F.when(needs_singles, F.slice("prefix", 1, "length"))
    signatures = F.concat(pairs.otherwise(empty_array), singles.otherwise(empty_array))
    return prefixes.select(
        "row", "doc_id", "load", F.explode(signatures).alias("signature")
    )


def _group_members(signatures: DataFrame) -> DataFrame:
    """Return one row per set and inverted list ``leader``, with the group's ``blocks`` count."""
    lists = signatures.groupBy("signature").agg(
        F.min("row").alias("leader"), F.max("row").alias("last")
    )
    postings = salted_join(
        signatures, lists.filter("leader < last").drop("last"), ["signature"]
    )
    members = postings.groupBy("leader", "row", "doc_id", "load")
    members = materialize(members.agg(F.collect_list("signature").alias("signatures")))
    groups = members.groupBy("leader").agg(_block_count(F.sum("load")).alias("blocks"))
    return materialize(salted_join(members, groups, ["leader"]))


def _block_count(load: Column) -> Column:
    return F.ceil(load / BLOCK_SHINGLES).cast("int")


def _block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("leader", "row"), num_blocks).cast("int")


def _build_diagonal_tiles(members: DataFrame) -> DataFrame:
    """Pair each block with itself, copying the leader to every block to connect near-duplicates."""
    blocks = F.when(
        F.col("row") == F.col("leader"), F.sequence(F.lit(0), F.col("blocks") - 1)
    )
    assigned_block = F.array(_block(F.col("blocks")))
    assigned = members.withColumn("block", F.explode(blocks.otherwise(assigned_block)))
    block = F.col("block")
    return assigned.withColumns(
        {"left": block, "right": block, "component": F.col("doc_id")}
    )


def _tiles_across_blocks(members: DataFrame, components: DataFrame) -> DataFrame:
    """Pair the blocks of sets outside a group's largest component with all blocks of the group."""
    labelled = salted_join(
        members, components.toDF("doc_id", "component"), ["doc_id"], "left"
    )
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "doc_id"))
    )
    component_loads = labelled.groupBy("leader", "component").agg(
        F.sum("load").alias("load")
    )
    groups = component_loads.groupBy("leader").agg(
        F.max(F.struct("load", "component")).alias("largest"),
        F.sum("load").alias("total"),
        F.count("*").alias("parts"),
    )
    groups = groups.filter("parts > 1").select(
        "leader",
        F.col("largest.component").alias("largest"),
        _block_count(F.col("total") - F.col("largest.load")).alias("outer"),
        _block_count(F.col("largest.load")).alias("inner"),
    )
    outer, inner = F.col("outer"), F.col("inner")
    in_largest = F.col("component") == F.col("largest")
    assigned = salted_join(labelled, groups, ["leader"]).withColumn(
        "block", F.when(in_largest, outer + _block(inner)).otherwise(_block(outer))
    )
    partners = F.sequence(
        F.lit(0), F.when(in_largest, outer).otherwise(outer + inner) - 1
    )
    return assigned.withColumn("partner", F.explode(partners)).withColumns(
        {"left": F.least("block", "partner"), "right": F.greatest("block", "partner")}
    )


def _scan_tiles(tiles: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    tile_rows = tiles.select(
        "leader", "left", "right", "block", "row", "signatures", "component"
    )
    with_shingles = tile_rows.join(sets.select("row", "size", "shingles"), "row")
    return with_shingles.groupBy("leader", "left", "right").applyInArrow(
        lambda tile: _find_spanning_edges(tile, percent),
        "node bigint, component bigint",
    )


def _find_spanning_edges(tile: pa.Table, percent: int) -> pa.Table:
    """Find spanning edges by probing the right block's inverted index with each left-block set."""
    sizes, old_labels, block = (
        tile[name].to_numpy() for name in ("size", "component", "block")
    )
    sets, shingle_count = _factorize_lists(tile["shingles"])
    signatures, signature_count = _factorize_lists(tile["signatures"])
    is_pending = block == tile["right"][0].as_py()
    is_indexed = is_pending[signatures.owners]
    postings = distinct_pairs(
        signatures.values[is_indexed], signatures.owners[is_indexed]
    )
    index = RaggedArray.grouped(*postings, signature_count)
    num_shared = sets.lengths
    labels = old_labels.copy()
    in_probe = np.zeros(shingle_count, bool)

    def meets_threshold(overlaps: np.ndarray, total_sizes: np.ndarray) -> np.ndarray:
        return 100 * overlaps >= percent * (total_sizes - overlaps)

    for probe in np.flatnonzero(block == tile["left"][0].as_py()):
        is_pending[probe] = False
        eligible = is_pending & (labels != labels[probe])
        eligible &= meets_threshold(
            np.minimum(num_shared, num_shared[probe]), sizes + sizes[probe]
        )
        if not eligible.any():
            continue
        hits = np.bincount(
            index.take(signatures.at(probe)).values, minlength=len(sizes)
        )
        candidates = np.flatnonzero(eligible & (hits > 0))
        candidate_sets = sets.take(candidates)
        in_probe[sets.at(probe)] = True
        overlaps = candidate_sets.sums(in_probe[candidate_sets.values])
        in_probe[sets.at(probe)] = False
        matches = candidates[
            meets_threshold(overlaps, sizes[candidates] + sizes[probe])
        ]
        if len(matches):
            labels_to_merge = np.append(labels[matches], labels[probe])
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()

    nodes, indices = np.unique(old_labels, return_index=True)
    changed = nodes != labels[indices]
    return pa.table({"node": nodes[changed], "component": labels[indices][changed]})


def _factorize_lists(lists: pa.ChunkedArray) -> tuple[RaggedArray, int]:
    """Return the lists encoded as zero-based codes, and the number of distinct values."""
    offsets, values = RaggedArray.from_arrow(lists)
    distinct, codes = np.unique(values, return_inverse=True)
    return RaggedArray(offsets, codes), len(distinct)
