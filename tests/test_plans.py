"""End-to-end pipeline tests through the library API and the CLI. All pages are synthetic."""

import json
import uuid
from dataclasses import replace

import pytest

from chartlake import Lakehouse, cli, load_config
from chartlake.gold.views import VIEWS, read_view
from chartlake.lakehouse import LAYERS
from chartlake.plans import refresh
from chartlake.plans.refresh import RefreshAttempt
from chartlake.plans.setup import describe_tables, reset_tables, table_names
from chartlake.plans.stage_log import StageLog
from chartlake.queries import all_queries
from chartlake.sources import catalog
from chartlake.sources.extracts import Extracts
from tests.support import bundle, june, landed, page_path, values


class SimulatedFailure(Exception):
    pass


def make_catalog_lakehouse(spark, root, **overrides):
    schema = f"lake_{uuid.uuid4().hex}"
    return Lakehouse(spark, load_config(root=str(root), schema=schema, **overrides))


def make_patient_page(city):
    return bundle({"resourceType": "Patient", "id": "a", "address": [{"city": city}]})


def snapshot_lakehouse(lake):
    bronze = lake.bronze("Patient")
    silver = lake.silver("Patient")
    tables = (
        lake.raw_pages,
        lake.run_log,
        bronze,
        bronze.quarantine,
        silver,
        silver.rejects,
    )
    stages = lake.stage_log.read().select("layer", "resource", "record_count")
    return [values(stages), *(values(table.read()) for table in tables)]


def test_reset_replaces_existing_tables(spark, tmp_path):
    lake = make_catalog_lakehouse(spark, tmp_path)
    spark.range(3).write.saveAsTable(lake.sql_name("silver_patient"))
    lake.run_log.overwrite(spark.range(3))
    spark.sql(f"CREATE VIEW {lake.sql_name('unrelated')} AS SELECT 1 AS one")
    reset_tables(lake)
    row_counts = set(values(describe_tables(lake), "table_name", "row_count"))
    assert len(row_counts) == 9 and {count for _, count in row_counts} == {0}
    assert all((tmp_path / layer).is_dir() for layer in LAYERS)


def test_all_catalog_tables_accept_sql_inserts(spark, tmp_path):
    lake = make_catalog_lakehouse(spark, tmp_path)
    reset_tables(lake)
    for name in table_names(lake):
        column = "log_id" if name == "run_log" else "ingestion_date"
        spark.sql(f"INSERT INTO {lake.sql_name(name)} ({column}) VALUES ('2025-06-01')")
    assert set(values(describe_tables(lake), "row_count")) == {(1,)}
    tables = lake.run_log, lake.bronze("Patient"), lake.silver("Patient")
    assert [table.read().count() for table in tables] == [1, 1, 1]


def test_same_day_runs_from_two_sites_write_to_custom_layer_paths(spark, tmp_path):
    paths = {"bronze": str(tmp_path / "cold"), "silver": "versions"}
    lake = make_catalog_lakehouse(
        spark, tmp_path / "lake", resources=["Patient"], paths=paths
    )
    for site in ("site_1", "site_2"):
        page = bundle({"resourceType": "Patient", "id": site})
        pages = landed(spark, {page_path("Patient").replace("site_1", site): page})
        RefreshAttempt(lake, june(15), landed=pages, name=site).run()
    for name, directory in (
        ("bronze_patient", "/cold/"),
        ("silver_patient", "/lake/versions/"),
    ):
        stored_df = spark.table(lake.sql_name(name))
        assert values(stored_df, "id") == [("site_1",), ("site_2",)]
        assert all(directory in path for path in stored_df.inputFiles())


def test_views_reflect_new_merges_and_ignore_stale_late_arriving_pages(spark, tmp_path):
    silver_config = {"patient": {"columns": {"is_current": "is_live"}}}
    lake = make_catalog_lakehouse(
        spark, tmp_path, resources=["Patient"], silver=silver_config
    )
    cities = []
    for run_day, page_day, city in ((15, 14, "Elm"), (17, 16, "Fir"), (18, 15, "Oak")):
        pages = landed(spark, {page_path("Patient", page_day): make_patient_page(city)})
        RefreshAttempt(lake, june(run_day), landed=pages).run()
        cities += values(read_view(lake, "gold_patient_demographics"), "address_city")
    assert cities == [("Elm",), ("Fir",), ("Fir",)]


def test_retry_after_each_stage_log_failure_matches_uninterrupted_run(
    spark, tmp_path, awkward_dir, monkeypatch
):
    responses = Extracts(spark, awkward_dir).api_responses()
    config = load_config(
        root=str(tmp_path / "whole"), schema=None, resources=["Patient"]
    )
    baseline_lake = Lakehouse(spark, config)
    retried_lake = Lakehouse(spark, replace(config, root=str(tmp_path / "broken")))
    RefreshAttempt(baseline_lake, june(25), responses).run()

    original_record = StageLog.record
    failed_stages = set()

    def fail_once_per_stage(log, outcomes):
        if not failed_stages.issuperset(outcomes):
            failed_stages.update(outcomes)
            raise SimulatedFailure
        original_record(log, outcomes)

    monkeypatch.setattr(StageLog, "record", fail_once_per_stage)
    for _ in ("raw", "bronze", "silver"):
        with pytest.raises(SimulatedFailure):
            RefreshAttempt(retried_lake, june(25), responses).run()
    RefreshAttempt(retried_lake, june(25), responses).run()
    assert snapshot_lakehouse(retried_lake) == snapshot_lakehouse(baseline_lake)
    assert list(RefreshAttempt(retried_lake, june(25), responses).stages()) == []


def test_stage_failure_skips_downstream_stages(spark, lake, monkeypatch):
    def fail(*args):
        raise SimulatedFailure

    monkeypatch.setattr(refresh, "load_pages", fail)
    with pytest.raises(SimulatedFailure):
        RefreshAttempt(lake, june(15), landed=landed(spark, {})).run()
    assert not lake.stage_log.exists()
    assert lake.silver("Patient").snapshot().batches == {}


def test_refresh_requires_exactly_one_input(lake):
    with pytest.raises(ValueError, match="either"):
        RefreshAttempt(lake, june(15))


@pytest.fixture
def command(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "start_session", lambda: spark)

    def run_cli(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_cli_builds_and_queries_lakehouse_from_files(spark, tmp_path, command):
    page_file = tmp_path / "tree" / page_path("Patient")
    page_file.parent.mkdir(parents=True)
    page_file.write_text(make_patient_page("Elm"))
    config_file = tmp_path / "settings.json"
    config_file.write_text(
        json.dumps({"root": str(tmp_path / "lake"), "schema": "from_files"})
    )
    config_args = ("--config", config_file)

    assert "silver_patient" in command("setup", *config_args)
    report = command(
        "refresh", *config_args, "--page-tree", tmp_path / "tree", "--day", "2025-06-15"
    )
    assert "Patient: MergeStats(new_records=1" in report
    assert "rewrote" in command("compact", *config_args)
    assert "Elm" in command(
        "sql", *config_args, "SELECT * FROM gold_patient_demographics"
    )
    assert set(VIEWS) < set(catalog.table_names(spark, "from_files"))
    spark.catalog.setCurrentDatabase("default")


def test_cli_streams_input_directory_into_silver(spark, tmp_path, command):
    landed(spark, {page_path("Patient"): make_patient_page("Elm")}).write.parquet(
        f"{tmp_path}/inbox"
    )
    command("stream", "--root", tmp_path / "lake", tmp_path / "inbox")
    assert values(spark.table("clinical_lakehouse.silver_patient"), "address_city") == [
        ("Elm",)
    ]
    orphan_paths = command("leftovers", "--root", tmp_path / "lake").splitlines()
    assert (
        spark.read.option("recursiveFileLookup", "true")
        .parquet(*orphan_paths)
        .isEmpty()
    )


def test_cli_lists_and_runs_built_in_queries(spark, tmp_path, sample_dir, command):
    assert len(command("list").splitlines()) == len(all_queries())
    command("query", "gold_top_conditions", sample_dir, "--output", tmp_path / "top")
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10
