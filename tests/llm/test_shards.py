"""Test that shard sizes stay bounded on skewed data."""

import numpy as np
import pytest

from chartlake.llm import shards
from chartlake.llm.shards import ShardedCorpus
from tests.llm.corpus import documents


@pytest.mark.parametrize("repeated_id", [7, None])
def test_heavily_duplicated_row_is_balanced_across_shards(
    spark, monkeypatch, repeated_id
):
    monkeypatch.setattr(shards, "LEAST_SHARD_BYTES", 4_000)
    monkeypatch.setattr(shards, "SHARD_BYTES", 8_000)
    rows = [(id, f"text {id}") for id in range(100, 2100)] + [
        (repeated_id, "the same")
    ] * 1000
    corpus = ShardedCorpus(documents(spark, rows))
    row_counts_df = corpus.map(lambda shard: [[len(shard.ids)]], "rows bigint")
    shard_sizes = [size for (size,) in row_counts_df.collect()]
    assert sum(shard_sizes) == len(rows)
    assert max(shard_sizes) < 1.5 * len(rows) / len(shard_sizes)


def test_tally_aggregates_across_shards_with_spark_compatible_types(spark, many_shards):
    corpus = ShardedCorpus(documents(spark, [(id, "text") for id in range(700)]))

    def count_keys(shard):
        keys = (shard.ids % 7).astype(np.uint64) * np.uint64(2**64 // 6)
        return np.unique(keys, return_counts=True)

    def get_global_counts(shard, aggregates):
        return [aggregates.for_keys(len(count_keys(shard)[0]))]

    aggregation = corpus.tally(
        count_keys, ["counts"], lambda keys, counts: keys.reduce(np.add, counts)
    )
    assert set(aggregation.replies.selectExpr("explode(answers)").collect()) == {(100,)}
    assert set(
        corpus.map(get_global_counts, "total bigint", aggregation).collect()
    ) == {(100,)}
