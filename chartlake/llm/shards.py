"""Corpus-wide word n-gram statistics, computed without shuffling one row per n-gram.

A corpus has one n-gram per word, so a Spark row per n-gram would shuffle many times the corpus
size. Instead, documents are grouped into shards. Each shard pre-aggregates its n-grams to distinct
keys and packs them into arrays, one row per key bucket. Spark aggregates those rows by bucket and
joins the results back by shard. Each distinct n-gram produces at most one record per shard.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges, runs
from chartlake.llm.texts import ddl_to_arrow_schema, sanitize_text
from chartlake.operators.frames import union_all
from chartlake.session import shuffle_partition_count
from chartlake.sources.scratch import materialize

# Approximate upper and lower bounds on the text size of a shard.
SHARD_BYTES = 4 * 1024 * 1024
LEAST_SHARD_BYTES = 256 * 1024

# Skewed IDs are collected by hash bucket to bound the size of the collected list.
_ID_BUCKETS = 16_384

_ROW_OVERHEAD_BYTES = 32

# ``start`` is the offset of the row's first key in its shard's key array.
_REQUEST_SCHEMA = "bucket int, shard int, start bigint, keys array<bigint>"
_RESPONSE_SCHEMA = "shard int, places array<int>, answers array<bigint>"


class Shard(NamedTuple):
    """A batch of documents. A null ID is stored as 0 in ``ids`` and false in ``has_id``."""

    number: int
    ids: np.ndarray
    has_id: np.ndarray
    texts: pa.Array

    @property
    def id_column(self) -> pa.Array:
        return pa.array(self.ids, mask=~self.has_id)


class ShardResponse(NamedTuple):
    """A shard's non-zero aggregation results and their indices in the key array it sent."""

    places: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, responses: pa.Table) -> ShardResponse:
        return cls(
            *(
                RaggedArray.from_arrow(responses[name]).values
                for name in ("places", "answers")
            )
        )

    def for_keys(self, num_keys: int) -> np.ndarray:
        dense = np.zeros(num_keys, np.int64)
        dense[self.places] = self.values
        return dense


class LazyShardResponses(NamedTuple):
    """Lazily evaluated aggregation results for all shards."""

    number: int
    replies: DataFrame


class KeyGroups(NamedTuple):
    """Contiguous groups of equal keys in one bucket's sorted records."""

    starts: np.ndarray
    lengths: np.ndarray

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce ``values`` by key and repeat the result for each record in the group."""
        return np.repeat(ufunc.reduceat(values, self.starts), self.lengths)


class ShardedCorpus:
    """Documents (``doc_id`` and ``text``), shuffled once into shards of bounded size."""

    def __init__(self, docs: DataFrame):
        texts, self.size = _salt_skewed_docs(docs)
        num_tasks = min(
            shuffle_partition_count(docs.sparkSession),
            math.ceil(self.size / LEAST_SHARD_BYTES),
        )
        self._tasks = max(num_tasks, 2)
        self._count = self._tasks * math.ceil(self.size / SHARD_BYTES / self._tasks)
        shard_id = F.pmod(F.xxhash64(*texts.columns), F.lit(self._count)).cast("int")
        self._texts = self._by_shard(
            texts.select("doc_id", "text", shard_id.alias("shard"))
        )
        self._tally_numbers = itertools.count()

    @property
    def short_key_mask(self) -> np.uint64:
        """Bit mask that truncates hashes while keeping the n-gram collision rate below 1%."""
        bits = min(64, self.size.bit_length() + 6)
        return np.uint64((2**bits - 1) << (64 - bits))

    def map(
        self, func: Callable[..., Sequence], ddl: str, *aggregations: LazyShardResponses
    ) -> DataFrame:
        """Apply ``func`` to each ``Shard`` and build a DataFrame from the columns it returns.

        ``func`` also receives the shard's ``ShardResponse`` for each of ``aggregations``.
        """
        schema = ddl_to_arrow_schema(ddl)
        agg_ids = [agg.number for agg in aggregations]

        def process_shard(key: tuple, docs: pa.Table, responses: pa.Table) -> pa.Table:
            shard_id, ids = key[0].as_py(), docs["doc_id"]
            texts = docs["text"].combine_chunks()
            shard = Shard(
                shard_id, ids.fill_null(0).to_numpy(), ids.is_valid().to_numpy(), texts
            )
            shard_responses = [
                ShardResponse.of(
                    responses.filter(responses["tally"].to_numpy() == agg_id)
                )
                for agg_id in agg_ids
            ]
            return pa.table(list(func(shard, *shard_responses)), schema=schema)

        shards = self._texts.groupBy("shard")
        if not aggregations:
            return shards.applyInArrow(
                lambda key, docs: process_shard(key, docs, None), ddl
            )
        responses = union_all(agg.replies for agg in aggregations)
        cogrouped = shards.cogroup(self._by_shard(responses).groupBy("shard"))
        return cogrouped.applyInArrow(process_shard, ddl)

    def tally(
        self,
        mapper: Callable[..., Sequence],
        columns: Sequence[str],
        reducer: Callable[..., np.ndarray],
        *dependencies: LazyShardResponses,
    ) -> LazyShardResponses:
        """Aggregate by key across all shards and route the results back to each shard.

        ``mapper`` is called like ``func`` in ``map``. It returns uniformly distributed 64-bit keys
        in ascending order, then an integer array for each of ``columns``. ``reducer`` receives
        ``KeyGroups`` and those arrays for one bucket across all shards, and returns one integer
        per record.
        """
        bucket_width = np.uint64(-(-(2**64) // self._count))
        response_schema = ddl_to_arrow_schema(_RESPONSE_SCHEMA)

        def build_requests(shard: Shard, *shard_responses: ShardResponse) -> list:
            keys, *values = mapper(shard, *shard_responses)
            buckets = (keys // bucket_width).astype(np.int64)
            starts, lengths = runs(buckets)
            list_arrays = (
                _to_list_array(lengths, column) for column in (keys, *values)
            )
            return [
                buckets[starts],
                np.full(len(starts), shard.number),
                starts,
                *list_arrays,
            ]

        def reduce_bucket(requests: pa.Table) -> pa.Table:
            keys = RaggedArray.from_arrow(requests["keys"])
            order = np.argsort(keys.values)
            values = (
                RaggedArray.from_arrow(requests[name]).values[order] for name in columns
            )
            results = np.zeros(len(order), np.int64)
            results[order] = reducer(KeyGroups(*runs(keys.values[order])), *values)
            indices = concat_ranges(requests["start"].to_numpy(), keys.lengths)
            is_nonzero = results != 0
            lengths = keys.sums(is_nonzero)
            list_arrays = (
                _to_list_array(lengths, column[is_nonzero])
                for column in (indices, results)
            )
            return pa.table(
                [requests["shard"], *list_arrays], schema=response_schema
            ).filter(lengths > 0)

        ddl = ", ".join(
            [_REQUEST_SCHEMA, *(f"{name} array<bigint>" for name in columns)]
        )
        requests = self.map(build_requests, ddl, *dependencies).repartitionById(
            self._tasks, "bucket"
        )
        responses = requests.groupBy("bucket").applyInArrow(
            reduce_bucket, _RESPONSE_SCHEMA
        )
        agg_id = next(self._tally_numbers)
        # End with a shuffle so that Spark can reuse the exchange in every downstream step.
        return LazyShardResponses(
            agg_id, self._by_shard(responses.withColumn("tally", F.lit(agg_id)))
        )

    def _by_shard(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionById(self._tasks, "shard")


def _salt_skewed_docs(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return IDs and texts, salted so that full-row hashes spread evenly, and their size in bytes.

    Duplicate rows hash to the same shard, so rows with a skewed ID get a ``copy`` salt. Salted rows
    are materialized because a retried task must send each row to the same partition as before.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(_ID_BUCKETS))
    id_stats = texts.groupBy("doc_id").agg(
        F.sum(F.octet_length("text") + _ROW_OVERHEAD_BYTES).alias("bytes"),
        F.count("*").alias("rows"),
    )
    is_skewed = (F.col("rows") > 1) & (F.col("bytes") > LEAST_SHARD_BYTES)
    total_bytes, hot_buckets = id_stats.agg(
        F.sum("bytes"), F.collect_set(F.when(is_skewed, bucket))
    ).first()
    if hot_buckets:
        salted = texts.filter(bucket.isin(hot_buckets))
        salted = materialize(salted.withColumn("copy", F.monotonically_increasing_id()))
        texts = texts.filter(~bucket.isin(hot_buckets)).unionByName(
            salted, allowMissingColumns=True
        )
    return texts, total_bytes or 1


def _to_list_array(lengths: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths), values.astype(np.int64, copy=False)
    )
