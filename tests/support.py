"""Helpers for building small test inputs and comparing results."""

import json
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import from_arrow_type

from chartlake.analytics import conditions
from chartlake.operators import latest, membership, sequences, sizes, skew
from chartlake.operators.frames import literal_table
from chartlake.raw import ingestion
from chartlake.schemas import LANDED_PAGES_SCHEMA, history_columns, load_columns
from chartlake.silver import catch_up
from chartlake.sources.extracts import EXTRACT_SCHEMAS


@contextmanager
def large_input_plans():
    """Lower size thresholds so small inputs exercise the code paths for large, skewed tables."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sizes, "ONE_TASK_BYTES", -1)
        patch.setattr(sequences, "ONE_TASK_BYTES", 1)
        patch.setattr(latest, "WIDE_SHUFFLE_BYTES", -1)
        patch.setattr(skew, "HOT_KEY_ROWS", 3)
        patch.setattr(membership, "BROADCAST_BYTES", 200)
        patch.setattr(conditions, "CODES_PER_BLOCK", 3)
        patch.setattr(catch_up, "DAYS_PER_JOB", 3)
        patch.setattr(ingestion, "BROADCAST_PAGES", 100)
        yield


def utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def june(day):
    return date(2025, 6, day)


def table(spark, schema, records):
    """Create a DataFrame from dicts, filling missing columns with null."""
    return literal_table(
        spark, schema, [tuple(map(record.get, schema)) for record in records]
    )


def make_bronze_row(resource, id, day=1, **fields):
    """Build a synthetic bronze row ingested on the given day of June 2025."""
    return {
        "id": id,
        "resource_type": resource,
        "raw_json": json.dumps({"id": id, **fields}, default=str),
        "extraction_timestamp": utc(f"{june(day)}T06:00"),
        "api_url": "https://clinic.example/r4",
        "ingestion_date": str(june(day)),
    } | fields


def make_version_row(
    resource, id, valid_from=date(2024, 1, 1), valid_to=None, **fields
):
    validity = {
        "is_current": valid_to is None,
        "valid_from": valid_from,
        "valid_to": valid_to,
    }
    return make_bronze_row(resource, id, **fields) | validity


def loads(spark, *rows):
    return table(spark, load_columns(rows[0]["resource_type"]), rows)


def history(spark, *rows):
    return table(spark, history_columns(rows[0]["resource_type"]), rows)


def bundle(*resources):
    return json.dumps(
        {"entry": [{"resource": resource} for resource in resources]}, indent=2
    )


def page_path(resource, day=14, number=1):
    return f"site_1/raw/{resource.lower()}/{june(day)}/page_{number}.json"


def landed(spark, content_by_path):
    """Create a DataFrame of landed pages from a mapping of file path to content."""
    pages = [
        {"file_path": path, "content": content}
        for path, content in content_by_path.items()
    ]
    return table(spark, LANDED_PAGES_SCHEMA, pages)


def values(df, *columns):
    """Collect rows as tuples in a deterministic order, with timestamps in UTC."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True),
        key=_order,
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_rows_read(spark, action):
    """Run `action` and return the number of rows its Spark tasks read from files."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job_info in jobs for stage_id in job_info.stageIds}
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def run_sql(data_dir, sql):
    """Run a DuckDB query over a directory of extracts and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in EXTRACT_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert _column_types(actual) == _column_types(expected)
    actual_rows = sorted(map(_normalise_record, actual.to_pylist()), key=_order)
    expected_rows = sorted(map(_normalise_record, expected.to_pylist()), key=_order)
    actual_counts, expected_counts = (
        Counter(map(_without_floats, rows)) for rows in (actual_rows, expected_rows)
    )
    assert (
        list(actual_counts - expected_counts)[:3]
        == list(expected_counts - actual_counts)[:3]
        == []
    )
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert _floats(row) == pytest.approx(_floats(expected_row), rel=1e-9), row


def _column_types(arrow_table):
    return [
        (field.name, from_arrow_type(field.type).simpleString())
        for field in arrow_table.schema
    ]


def _normalise_record(record):
    """Canonicalise JSON and move floats last so rounding errors do not affect row order."""
    if record.get("raw_json"):
        record["raw_json"] = json.dumps(json.loads(record["raw_json"]), sort_keys=True)
    row = [
        tuple(value) if isinstance(value, list) else value for value in record.values()
    ]
    return (*_without_floats(row), *_floats(row))


def _floats(row):
    return [value for value in row if isinstance(value, float)]


def _without_floats(row):
    return tuple("float" if isinstance(value, float) else value for value in row)


def _order(row):
    return [
        (value is None, str(value) if hasattr(value, "__len__") else value)
        for value in row
    ]
