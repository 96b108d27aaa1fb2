"""Bin packing of pieces into training sequences, with a lower-bound certificate per partition.

Each partition runs best-fit decreasing and compares its bin count with a lower bound from dual
feasible functions. If they are equal, the packing is certified optimal. Partitions with an
optimality gap shuffle their non-full bins to new partitions, which repack those pieces and keep the
result only if it uses fewer bins. A certified partition may still have space for another's surplus
small pieces, so while the total exceeds the global lower bound, later exchanges include every
non-full bin.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.llm.arrays import lengths_to_offsets
from chartlake.llm.texts import ddl_to_arrow_schema
from chartlake.operators.frames import unique_column_name, union_all, expand_struct
from chartlake.sources.scratch import materialize

# Target number of pieces per task, which gives best-fit enough small pieces to fill the bins.
PARTITION_PIECES = 32_768

# Number of staircase functions evaluated for the lower bound.
_STAIRCASES = 32

_PLACEMENT_SCHEMA = (
    "item bigint, length bigint, bin bigint, offset bigint, room bigint, "
    "part bigint, bins bigint, lower_bound bigint, saved bigint"
)


class PackingResult(NamedTuple):
    """The packed ``pieces``, the number of ``bins`` used and a ``lower_bound`` on that number.

    ``certificates`` holds the bin count and lower bound for each ``exchange`` and ``part``.
    """

    pieces: DataFrame
    bins: int
    lower_bound: int
    certificates: DataFrame


def pack(pieces: DataFrame, capacity: int, max_exchanges: int = 5) -> PackingResult:
    """Pack rows contiguously by ``length``, assigning each a ``sequence_id`` and an ``offset``.

    Existing columns with those two names are overwritten, and all others are preserved. Duplicate
    rows are packed separately. Rows whose length is null, below 1 or above ``capacity`` get nulls.
    The placement order of equal-length rows is unspecified.
    """
    item_col = unique_column_name("item", pieces)
    length = F.col("length").cast("bigint")
    indexed = materialize(pieces.withColumn(item_col, F.monotonically_increasing_id()))
    to_pack = indexed.filter(length.between(1, capacity)).select(
        item_col, length, item_col, F.lit(0)
    )
    to_pack = to_pack.toDF("item", "length", "bin", "offset")

    # Safe to collect: the number of distinct lengths is bounded by the capacity.
    histogram = np.array(sorted(to_pack.groupBy("length").count().collect()), np.int64)
    sizes, counts = histogram.reshape(-1, 2).T
    num_bins = int(counts.sum())
    bound = lower_bound(sizes, counts, capacity)

    skipped, certificates = [], []
    for exchange in range(max_exchanges + 1):
        num_parts = max(
            1, math.ceil((to_pack.count() if exchange else num_bins) / PARTITION_PIECES)
        )
        packed = materialize(
            _shuffle_and_repack(to_pack, capacity, num_parts, exchange)
        )
        stats = packed.select("part", "bins", "lower_bound", "saved").distinct()
        certificates.append(
            stats.select(F.lit(exchange).alias("exchange"), "*").drop("saved")
        )
        (bins_saved,) = stats.agg(F.zeroifnull(F.sum("saved"))).first()
        num_bins = num_bins - bins_saved
        all_packed = union_all([packed, *skipped])
        if num_bins == bound or (exchange != 1 and (num_parts == 1 or not bins_saved)):
            break
        needs_repack = F.expr(
            "room > 0" if exchange else "room > 0 AND bins > lower_bound"
        )
        to_pack = all_packed.filter(needs_repack)
        skipped = [all_packed.filter(~needs_repack)]

    placement_col = unique_column_name("place", indexed)
    placements = all_packed.select(
        F.col("item").alias(item_col),
        F.struct(F.col("bin").alias("sequence_id"), "offset").alias(placement_col),
    )
    joined = expand_struct(
        indexed.join(placements, item_col, "left"), F.col(placement_col)
    )
    return PackingResult(
        joined.drop(item_col, placement_col), num_bins, bound, union_all(certificates)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate packed ``tokenize_into_pieces`` rows to ``ids`` and ``pieces`` per ``sequence_id``.

    A sequence holds at most one piece per token of capacity, so the collected lists are bounded.
    """
    members = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    grouped = pieces.filter("sequence_id IS NOT NULL").groupBy("sequence_id")
    return grouped.agg(members.alias("members")).select(
        "sequence_id",
        F.aggregate(
            "members.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.transform("members", lambda member: member.dropFields("ids")).alias("pieces"),
    )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin id (the index of the bin's first item) and its offset in that bin."""
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    residuals: list[int] = []
    bins_by_residual: dict[int, list[int]] = defaultdict(list)
    order = np.argsort(-lengths, kind="stable")
    for index, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        best_fit = bisect_left(residuals, length)
        if best_fit == len(residuals):
            bin_id, residual = index, capacity
        else:
            residual = residuals[best_fit]
            bin_id = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residuals[best_fit]
        bins[index], offsets[index] = bin_id, capacity - residual
        if not bins_by_residual[residual - length]:
            insort(residuals, residual - length)
        bins_by_residual[residual - length].append(bin_id)
    return bins, offsets


def lower_bound(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the bin count, given ascending piece ``sizes`` and their ``counts``.

    A dual feasible function transforms sizes so that any items that fit in a bin still fit, which
    makes the transformed volume a lower bound. This uses integer versions of the threshold and
    staircase families from Fekete and Schepers, "New classes of fast lower bounds for bin packing
    problems" (2001).
    """
    cum_sizes = lengths_to_offsets(sizes * counts)
    cum_counts = lengths_to_offsets(counts)

    # Sizes below a threshold count as zero, and sizes above capacity - threshold as a full bin.
    thresholds = np.append(sizes[2 * sizes <= capacity], (capacity + 1) // 2)
    start = np.searchsorted(sizes, thresholds)
    end = np.searchsorted(sizes, capacity - thresholds, side="right")
    bounds = (
        cum_counts[-1]
        - cum_counts[end]
        - (cum_sizes[start] - cum_sizes[end]) // capacity
    )

    steps = np.arange(1, _STAIRCASES + 1)[:, None]
    quotients, remainders = np.divmod((steps + 1) * sizes, capacity)
    rounded = np.where(remainders == 0, steps * sizes, quotients * capacity) @ counts
    return int(max(bounds.max(), (-(-rounded // (steps[:, 0] * capacity))).max()))


def _shuffle_and_repack(
    df: DataFrame, capacity: int, parts: int, exchange: int
) -> DataFrame:
    """Repartition and repack, keeping bins intact so each partition can fall back on its input."""
    schema = ddl_to_arrow_schema(_PLACEMENT_SCHEMA)

    def repack(rows: pa.Table) -> pa.Table:
        items, lengths, bins, offsets, part = (
            c.to_numpy() for c in rows.sort_by("item").columns
        )
        first_indices, new_offsets = best_fit_decreasing(lengths, capacity)
        bins_saved = max(0, np.sum(offsets == 0) - np.sum(new_offsets == 0))
        if bins_saved:
            bins, offsets = items[first_indices], new_offsets

        bin_indices = np.unique(bins, return_inverse=True)[1]
        residuals = capacity - np.bincount(bin_indices, lengths).astype(np.int64)
        bound = lower_bound(*np.unique(lengths, return_counts=True), capacity)
        stats = (
            np.full(len(items), stat) for stat in (len(residuals), bound, bins_saved)
        )
        columns = [items, lengths, bins, offsets, residuals[bin_indices], part, *stats]
        return pa.table(columns, schema=schema)

    partition_id = F.pmod(F.xxhash64("bin", F.lit(exchange)), F.lit(parts)).alias(
        "part"
    )
    rows = df.select("item", "length", "bin", "offset", partition_id)
    return rows.groupBy("part").applyInArrow(repack, _PLACEMENT_SCHEMA)
