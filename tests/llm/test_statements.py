"""Test queries that have a SQL equivalent against its result in DuckDB."""

import duckdb
import pyarrow as pa
import pytest

from chartlake.llm import queries
from chartlake.queries import get_query_sql
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_decontamination,
        queries.exact_top_k_search,
        queries.substring_dedup,
        queries.ngram_jaccard_join,
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'"
            )
        expected = pa.table(connection.sql(get_query_sql(query)))
    assert_same_rows(query(spark, sample_dir).toArrow(), expected)
