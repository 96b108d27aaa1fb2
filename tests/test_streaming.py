"""Tests that streams process rows exactly once across crashes and restarts."""

from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from chartlake import Lakehouse
from chartlake.bronze.flatten import flatten
from chartlake.queries import get_query_sql
from chartlake.silver.replay import replay_loads
from chartlake.sources.extracts import EXTRACT_SCHEMAS, Extracts
from chartlake.sources.location import Location
from chartlake.sources.tables import Table
from chartlake.streaming import queries, runner
from chartlake.streaming.conditions import start_condition_analysis
from chartlake.streaming.ingest import start_bronze, start_first_seen, start_silver
from chartlake.streaming.monitors import start_arrival_monitor, start_fetch_monitor
from tests.support import assert_same_rows, bundle, page_path, run_sql, values

FETCHED_VERSIONS_SQL = """
    SELECT id, raw_json ->> '$.meta.versionId', ingestion_date, extraction_timestamp, raw_json
    FROM observation_loads
    WHERE id IS NOT NULL"""


@pytest.fixture
def data(spark, awkward_dir):
    return Extracts(spark, awkward_dir)


@pytest.fixture
def run_with_crashes(data, monkeypatch):
    """Run a stream in two micro-batches, injecting a crash after each table commit in the second."""
    original_publish = Table.publish
    crashed_tables = []

    def publish_and_crash(table, base, staged, replacing=(), batch=None):
        original_publish(table, base, staged, replacing, batch)
        if batch.number == 1 and not base.holds(batch):
            crashed_tables.append(table)
            raise RuntimeError("made-up crash")

    def run_stream(extract, start_query):
        monkeypatch.setattr(Table, "publish", publish_and_crash)
        stream_df = runner.read_parquet_stream(
            data.location(extract), EXTRACT_SCHEMAS[extract], maxFilesPerTrigger=2
        )
        while True:
            try:
                start_query(stream_df).awaitTermination()
            except StreamingQueryException as error:
                assert "made-up crash" in str(error)
            else:
                assert crashed_tables
                return

    return run_stream


def assert_table_matches_query(table, query, data):
    assert_same_rows(
        table.read().toArrow(), run_sql(data.folder.path, get_query_sql(query))
    )


def assert_versions_emitted_once(emitted_rows, data_dir):
    fetched_rows = {
        tuple(row.values())
        for row in run_sql(data_dir, FETCHED_VERSIONS_SQL).to_pylist()
    }
    assert set(emitted_rows) <= fetched_rows
    version_keys = {row[:2] for row in fetched_rows}
    assert (
        len(emitted_rows) == len({row[:2] for row in emitted_rows}) == len(version_keys)
    )


def test_bronze_recovers_from_crashes(lake, data, run_with_crashes):
    run_with_crashes("landed_pages", partial(start_bronze, lake))
    for resource in lake.config.resources:
        expected_df = flatten(data.landed_pages(), resource)
        assert values(lake.bronze(resource).read()) == values(expected_df)


def test_silver_recovers_from_crashes(spark, data, run_with_crashes):
    lake = Lakehouse.sandbox(spark, resources=["Patient"])
    run_with_crashes("landed_pages", partial(start_silver, lake))
    table = lake.silver("Patient")
    bronze_df = flatten(data.landed_pages(), "Patient")
    assert values(table.read()) == values(replay_loads(bronze_df, table.spec))
    assert values(table.rejects.read()) == values(bronze_df.filter("id IS NULL"))


def test_version_deduplication_recovers_from_crashes(lake, data, run_with_crashes):
    table = Table(lake.root / "versions")
    checkpoint = lake.stream_checkpoint("versions")
    run_with_crashes(
        "observation_loads", partial(start_first_seen, table, checkpoint=checkpoint)
    )
    columns = ("id", "version_id", "ingestion_date", "extraction_timestamp", "raw_json")
    assert_versions_emitted_once(values(table.read(), *columns), data.folder.path)


def test_condition_analysis_recovers_from_crashes(lake, data, run_with_crashes):
    gold = lake.gold("conditions")
    checkpoint = lake.stream_checkpoint("conditions")
    state_location = lake.root / "counted"
    start_query = partial(
        start_condition_analysis, gold, state_location, checkpoint=checkpoint, buckets=4
    )
    run_with_crashes("condition_loads", start_query)
    assert_table_matches_query(gold, queries.stream_gold_conditions, data)


def test_small_late_batch_rewrites_only_affected_buckets(lake, data):
    gold = lake.gold("conditions")
    input_location = lake.root / "inbox"
    state_location = lake.root / "counted"
    initial_df, folders = data.loads("Condition"), []
    updates = {"ingestion_date": F.lit("2025-01-01"), "code_code": F.lit("new code")}
    single_row_id = (
        initial_df.groupBy("id").count().filter("count = 1").dropna().first().id
    )
    for batch_df in (
        initial_df,
        initial_df.filter(F.col("id") == single_row_id).withColumns(updates),
    ):
        batch_df.write.mode("append").parquet(input_location.path)
        stream_df = runner.read_parquet_stream(
            input_location, EXTRACT_SCHEMAS["condition_loads"]
        )
        checkpoint = lake.stream_checkpoint("conditions")
        start_condition_analysis(
            gold, state_location, stream_df, checkpoint, 64
        ).awaitTermination()
        folders.append(set(Table(state_location).snapshot().folders))
    assert len(folders[0] - folders[1]) <= 2 and len(folders[0]) > 10
    assert values(gold.read().filter("code_code = 'new code'"), "condition_count") == [
        (1,)
    ]


def test_fetch_monitor_recovers_from_crashes(lake, data, run_with_crashes):
    table = lake.gold("fetches")
    checkpoint = lake.stream_checkpoint("fetches")
    run_with_crashes(
        "api_responses", partial(start_fetch_monitor, table, checkpoint=checkpoint)
    )
    assert_table_matches_query(table, queries.stream_fetch_monitor, data)


def test_arrival_monitor_recovers_from_crashes(lake, data, run_with_crashes):
    table = lake.gold("arrivals")
    checkpoint = lake.stream_checkpoint("arrivals")
    patients_df = data.history("Patient")
    start_query = partial(
        start_arrival_monitor, table, patients=patients_df, checkpoint=checkpoint
    )
    run_with_crashes("observation_loads", start_query)
    assert_table_matches_query(table, queries.stream_observation_arrivals, data)


def test_landed_page_files_are_ingested_exactly_once(spark, tmp_path):
    lake = Lakehouse.sandbox(spark, resources=["Patient"])
    for day, id in ((15, "a"), (14, "b")):
        page_file = tmp_path / page_path("Patient", day)
        page_file.parent.mkdir(parents=True)
        page_file.write_text(bundle({"resourceType": "Patient", "id": id}))
        start_bronze(
            lake, runner.read_page_stream(Location(spark, tmp_path))
        ).awaitTermination()
    assert values(lake.bronze("Patient").read(), "id", "file_path") == [
        ("a", page_path("Patient", 15)),
        ("b", page_path("Patient", 14)),
    ]


@pytest.mark.parametrize("extracts", ["sample", "empty"])
def test_observation_dedup_emits_each_version_once(request, spark, extracts):
    data_dir = request.getfixturevalue(f"{extracts}_dir")
    assert_versions_emitted_once(
        values(queries.stream_observation_dedup(spark, data_dir)), data_dir
    )


@pytest.mark.parametrize("extracts", ["sample", "awkward"])
def test_replay_delivers_each_row_once_across_micro_batches(
    request, spark, lake, extracts
):
    source = Extracts(spark, request.getfixturevalue(f"{extracts}_dir"))
    batch_sizes = []
    start_query = partial(
        runner.start_batches,
        handle=lambda batch_df, batch: batch_sizes.append(batch_df.count()),
        checkpoint=lake.stream_checkpoint("sizes"),
    )
    runner.replay_as_stream(
        source.location("run_log"), EXTRACT_SCHEMAS["run_log"], start_query
    )
    assert len(batch_sizes) == 3 and all(batch_sizes)
    assert sum(batch_sizes) == source.run_log().count()


def test_replay_sizes_state_partitions_unless_set_in_session(spark, data, monkeypatch):
    conf_key = "spark.sql.shuffle.partitions"
    input_location = data.location("condition_loads")
    partition_counts = []

    def start_query(stream_df):
        partition_counts.append(int(spark.conf.get(conf_key)))
        return SimpleNamespace(awaitTermination=lambda: None)

    monkeypatch.setattr(runner, "STORE_BYTES", 1)
    session_partitions = spark.conf.get(conf_key)
    spark.conf.unset(conf_key)
    try:
        runner.replay_as_stream(
            input_location, EXTRACT_SCHEMAS["condition_loads"], start_query
        )
        assert spark.conf.get(conf_key, None) is None
    finally:
        spark.conf.set(conf_key, session_partitions)
    runner.replay_as_stream(
        input_location, EXTRACT_SCHEMAS["condition_loads"], start_query
    )
    assert partition_counts[0] == partition_counts[1] > 1000
    assert partition_counts[2:] == [int(session_partitions)] * 2
