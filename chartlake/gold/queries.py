"""Gold views and reports that use the history extracts as their silver tables."""

from pyspark.sql import DataFrame, SparkSession

from chartlake.gold import reports
from chartlake.gold.views import (
    VIEWS,
    evaluate_view,
    publish_views,
    read_view,
    get_required_resources,
)
from chartlake.lakehouse import Lakehouse
from chartlake.schemas import history_columns
from chartlake.sources import catalog
from chartlake.sources.extracts import Extracts

REPORT_YEAR = 2025


def gold_patient_demographics(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """List current patients with first name, age and location."""
    return _publish_view(spark, data_dir, "gold_patient_demographics", year)


def gold_encounter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List current encounters with their patient id and duration in calendar days."""
    return _publish_view(spark, data_dir, "gold_encounter_summary")


def gold_patient_encounter_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encounter count and the first and last encounter for each current patient."""
    return _publish_view(spark, data_dir, "gold_patient_encounter_facts")


def gold_observation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the current measured values per observation code and unit."""
    return _publish_view(spark, data_dir, "gold_observation_summary")


def gold_condition_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current conditions and their patients per diagnosis and clinical status."""
    return _publish_view(spark, data_dir, "gold_condition_analysis")


def gold_layer_publish(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Create or replace all five views and count the rows of each."""
    return reports.count_view_rows(
        _publish_from_extracts(spark, data_dir, "gold_layer", list(VIEWS), year)
    )


def gold_top_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most common conditions."""
    return reports.get_top_conditions(
        _evaluate_from_extracts(spark, data_dir, "gold_condition_analysis")
    )


def gold_patients_over_50(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """List the current patients older than 50."""
    demographics = _evaluate_from_extracts(
        spark, data_dir, "gold_patient_demographics", year
    )
    return reports.filter_patients_older_than(demographics, 50)


def gold_observations_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all observation statistics from the most to the least frequent."""
    return reports.rank_observations_by_count(
        _evaluate_from_extracts(spark, data_dir, "gold_observation_summary")
    )


def gold_view_previews(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Preview ten arbitrary rows of each view as a spot check after a run."""
    return reports.preview_views(
        {view: _evaluate_from_extracts(spark, data_dir, view, year) for view in VIEWS}
    )


def _evaluate_from_extracts(
    spark: SparkSession, data_dir: str, view: str, year: int = REPORT_YEAR
) -> DataFrame:
    return evaluate_view(
        view, Extracts(spark, data_dir).histories(*get_required_resources(view)), year
    )


def _publish_view(
    spark: SparkSession, data_dir: str, view: str, year: int = REPORT_YEAR
) -> DataFrame:
    return _publish_from_extracts(spark, data_dir, view, [view], year)[view]


def _publish_from_extracts(
    spark: SparkSession, data_dir: str, job: str, views: list[str], year: int
) -> dict[str, DataFrame]:
    """Register history extracts as external silver tables (no copy) and publish views over them."""
    lake = Lakehouse.sandbox(spark, job)
    extracts = Extracts(spark, data_dir)
    for resource in get_required_resources(*views):
        location = extracts.location(f"{resource.lower()}_history")
        table_name = lake.silver(resource).sql_name
        catalog.register_external_table(table_name, location, history_columns(resource))
    return {view: read_view(lake, view) for view in publish_views(lake, year, views)}
