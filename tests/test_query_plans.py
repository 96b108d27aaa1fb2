"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from chartlake import load_config
from chartlake.bronze.flatten import flatten_entries
from chartlake.queries import all_queries
from chartlake.raw.fetches import select_accepted_pages, validate_pages
from chartlake.raw.ingestion import join_page_content
from chartlake.schemas import RESOURCE_TYPES
from chartlake.silver.merge import merge
from chartlake.sources.extracts import Extracts
from chartlake.sources.tables import Table
from tests.support import june, get_physical_plan

QUERIES = all_queries()
GOLD_QUERY_NAMES = [name for name in QUERIES if name.startswith("gold_")]
READ_ONLY_QUERY_NAMES = [
    name
    for name, query in QUERIES.items()
    if re.search("audit|analytics", query.__module__)
]

# The JVM does not JIT-compile methods whose bytecode exceeds this size in bytes.
JIT_METHOD_SIZE_LIMIT = 8000


def shuffled_columns(frame):
    explain = frame.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain(frame._jdf.queryExecution(), "formatted")
    return " ".join(re.findall(r"\) Exchange\nInput(.*)", plan))


@pytest.fixture(scope="module")
def verbose(spark):
    """Return a session whose plans list all scanned columns without truncation."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "5000")
    return session


@pytest.mark.parametrize("name", READ_ONLY_QUERY_NAMES)
def test_queries_avoid_cross_joins_and_python_udfs(spark, data_root, name):
    plan = get_physical_plan(QUERIES[name](spark, str(data_root / "sf0.001")))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan)


@pytest.mark.parametrize("name", GOLD_QUERY_NAMES)
def test_gold_queries_prune_raw_json(verbose, sample_dir, name):
    assert "raw_json" not in get_physical_plan(QUERIES[name](verbose, sample_dir))


def test_flatten_avoids_shuffle_and_stays_under_jit_limit(spark, sample_dir):
    entries = flatten_entries(
        Extracts(spark, sample_dir).landed_pages(), RESOURCE_TYPES
    )
    assert "Exchange" not in get_physical_plan(entries)
    code = spark._jvm.PythonSQLUtils.explainString(
        entries._jdf.queryExecution(), "codegen"
    )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))
        < JIT_METHOD_SIZE_LIMIT
    )


def test_merge_does_not_shuffle_target_rows(spark, lake, sample_dir, monkeypatch):
    original_stage, plans = Table.stage, {}

    def capture_plan_and_stage(table, rows):
        plans[table.location.name] = get_physical_plan(rows)
        return original_stage(table, rows)

    monkeypatch.setattr(Table, "stage", capture_plan_and_stage)
    table = lake.silver("Patient")
    extracts = Extracts(spark, sample_dir)
    merge(table, extracts.loads("Patient"), june(15), extracts.history("Patient"))
    assert "BroadcastHashJoin" in plans["patient"]
    assert "Exchange hashpartitioning" not in plans["patient"]
    current_df = table.read().where("is_current")
    assert re.search(r"PushedFilters: \[[^]]*is_current", get_physical_plan(current_df))
    snapshot = table.snapshot()
    assert (
        table.scan(snapshot.columns, table.current_folders(snapshot)).count()
        == current_df.count()
    )


@pytest.mark.parametrize(
    "name",
    ["silver_change_classification", "silver_untracked_changes", "stale_merge_sources"],
)
def test_large_previews_do_not_shuffle_raw_json_tiebreaker(
    verbose, sample_dir, as_if_large, name
):
    assert "raw_json" not in shuffled_columns(QUERIES[name](verbose, sample_dir))


def test_page_content_is_joined_in_file_groups_without_shuffle(
    spark, awkward_dir, as_if_large
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    responses = Extracts(session, awkward_dir).api_responses()
    manifest = select_accepted_pages(validate_pages(responses, load_config().paging))
    chunks = join_page_content(manifest, responses)
    assert len(chunks) > 1 and not any(map(shuffled_columns, chunks))
    assert sum(chunk.count() for chunk in chunks) == manifest.count()


def test_top_conditions_applies_limit_per_partition(spark, sample_dir):
    assert "TakeOrderedAndProject" in get_physical_plan(
        QUERIES["gold_top_conditions"](spark, sample_dir)
    )


def test_latest_observations_limits_series_to_two_rows_before_shuffle(
    spark, sample_dir
):
    plan = get_physical_plan(QUERIES["latest_patient_observations"](spark, sample_dir))
    assert "row_number(), 2, Partial" in plan
