"""End-to-end pipeline runs over a directory of extracts, each in a sandbox lakehouse."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.gold.views import publish_views, read_view
from chartlake.lakehouse import Lakehouse
from chartlake.operators.frames import literal_table
from chartlake.plans.named import count_by_name, insert_by_name, merge_by_name
from chartlake.plans.refresh import RefreshAttempt
from chartlake.plans.setup import describe_tables, reset_tables, table_names
from chartlake.plans.stage_log import Stage
from chartlake.session import map_concurrently
from chartlake.silver.queries import MERGE_DAY
from chartlake.sources.extracts import Extracts

REFRESH_DAY = date(2025, 6, 22)
BUILD_DAY = date(2025, 6, 25)

_OBJECT_COUNT_SCHEMA = {
    "round_number": "int",
    "object_name": "string",
    "object_type": "string",
    "row_count": "bigint",
    "current_rows": "bigint",
}


def setup_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a lakehouse to nine empty tables with the extracts' schemas and list their columns."""
    return describe_tables(_create_empty_lakehouse(Extracts(spark, data_dir), "setup"))


def named_table_workflow(
    spark: SparkSession, data_dir: str, run_date: date = MERGE_DAY
) -> DataFrame:
    """Run two load-and-merge rounds by catalog name, counting every table and view after each.

    Round 1 loads the run log and all but the latest ingestion date. Round 2 loads that date.
    """
    extracts, counts = Extracts(spark, data_dir), []
    lake = _create_empty_lakehouse(extracts, "named")
    object_names = [*table_names(lake), *publish_views(lake)]
    insert_by_name(lake, lake.config.run_log_table, extracts.run_log())

    def load_and_merge(round_number: int, resource: str) -> None:
        loads = extracts.loads(resource)
        name = resource.lower()
        is_latest = (
            F.col("ingestion_date") == loads.agg(F.max("ingestion_date")).first()[0]
        )
        insert_by_name(
            lake,
            f"bronze_{name}",
            loads.filter(is_latest if round_number == 2 else ~is_latest),
        )
        merge_by_name(
            lake,
            f"bronze_{name}",
            f"silver_{name}",
            run_date + timedelta(days=round_number - 1),
        )

    for round_number in (1, 2):
        map_concurrently(
            spark, partial(load_and_merge, round_number), lake.config.resources
        )
        counts_by_name = map_concurrently(
            spark, partial(count_by_name, lake), object_names
        )
        counts += [
            (round_number, name, *table_counts)
            for name, table_counts in counts_by_name.items()
        ]
    return literal_table(spark, _OBJECT_COUNT_SCHEMA, counts)


def full_build_from_responses(
    spark: SparkSession, data_dir: str, run_date: date = BUILD_DAY
) -> DataFrame:
    """Build all layers from the API responses and return the patient encounter facts."""
    lake = Lakehouse.sandbox(spark, "full_build")
    RefreshAttempt(
        lake, run_date, responses=Extracts(spark, data_dir).api_responses()
    ).run()
    return read_view(lake, "gold_patient_encounter_facts")


def daily_refresh_from_pages(
    spark: SparkSession, data_dir: str, run_date: date = REFRESH_DAY
) -> DataFrame:
    """Merge the landed pages into the existing histories and return the condition analysis."""
    lake = Lakehouse.sandbox(spark, "daily_refresh")
    extracts = Extracts(spark, data_dir)
    RefreshAttempt(
        lake, run_date, landed=extracts.landed_pages(), histories=extracts.histories()
    ).run()
    return read_view(lake, "gold_condition_analysis")


def refresh_resume_after_stop(
    spark: SparkSession, data_dir: str, run_date: date = BUILD_DAY
) -> DataFrame:
    """Interrupt a build after the silver Encounter stage, resume it and return the stage log.

    To simulate recovery, the two attempts share only the configuration and persisted state.
    """
    lake = Lakehouse.sandbox(spark)
    responses = Extracts(spark, data_dir).api_responses()
    for stage in RefreshAttempt(lake, run_date, responses).stages():
        if stage == Stage("silver", "Encounter"):
            break

    reopened_lake = Lakehouse(spark, lake.config)
    RefreshAttempt(reopened_lake, run_date, responses).run()
    stages = reopened_lake.stage_log.read()
    return stages.select("layer", "resource", "status", "attempt", "record_count")


def _create_empty_lakehouse(extracts: Extracts, job_name: str) -> Lakehouse:
    lake = Lakehouse.sandbox(extracts.spark, job_name)
    bronze_schemas = {
        name: extracts.stored_columns(f"{name.lower()}_loads")
        for name in lake.config.resources
    }
    reset_tables(lake, bronze_schemas, extracts.stored_columns("run_log"))
    return lake
