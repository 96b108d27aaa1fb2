"""Tests for the sampling and ordering guarantees of gold reports."""

import json
from collections import Counter
from datetime import datetime

from chartlake.gold import queries
from chartlake.gold.views import VIEWS
from chartlake.queries import get_query_sql
from tests.support import run_sql


def test_previews_sample_ten_rows_from_each_view(spark, awkward_dir):
    def to_canonical_json(record):
        non_null = {name: value for name, value in record.items() if value is not None}
        for name, value in non_null.items():
            if isinstance(value, datetime):
                non_null[name] = value.timestamp()
            elif name.startswith("period_") or name.endswith("_encounter"):
                non_null[name] = datetime.fromisoformat(value).timestamp()
            elif isinstance(value, float):
                non_null[name] = f"{value:.9g}"
        return json.dumps(non_null, sort_keys=True)

    previews = queries.gold_view_previews(spark, awkward_dir).collect()
    for view in VIEWS:
        preview_rows = [row for row in previews if row.view_name == view]
        reference_rows = run_sql(
            awkward_dir, get_query_sql(getattr(queries, view))
        ).to_pylist()
        assert sorted(row.sample_number for row in preview_rows) == list(range(1, 11))
        sampled = Counter(
            to_canonical_json(json.loads(row.row_json)) for row in preview_rows
        )
        assert sampled <= Counter(map(to_canonical_json, reference_rows))


def test_observations_are_sorted_by_rank(spark, sample_dir):
    ranks = [
        row.place
        for row in queries.gold_observations_by_count(spark, sample_dir).collect()
    ]
    assert ranks == list(range(1, len(ranks) + 1))
