"""Clinical analytics queries over a directory of extracts."""

from pyspark.sql import DataFrame, SparkSession

from chartlake.analytics import (
    admissions,
    conditions,
    encounters,
    observations,
    patients,
    sketches,
)
from chartlake.gold.queries import REPORT_YEAR
from chartlake.lakehouse import Lakehouse
from chartlake.schemas import CLINICAL_TYPES
from chartlake.sources.extracts import Extracts


def encounter_facts_current_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's encounter count and time range from current versions only."""
    extracts = Extracts(spark, data_dir)
    return patients.build_encounter_facts(
        extracts.history("Patient"), extracts.history("Encounter")
    )


def observation_summary_with_zeros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise landed observations, keeping the zeros that the bronze load stores as null."""
    return observations.summarize_with_zeros(Extracts(spark, data_dir).landed_pages())


def patient_overview(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Write and return a gold table with one wide row per patient."""
    table = Lakehouse.sandbox(spark).gold("patient_overview")
    table.overwrite(
        patients.build_overview(Extracts(spark, data_dir).histories(), year)
    )
    return table.read()


def encounters_with_patient_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each encounter to its patient's attributes as of the encounter's start date."""
    extracts = Extracts(spark, data_dir)
    return encounters.with_patient_as_of(
        extracts.history("Encounter"), extracts.history("Patient")
    )


def encounter_observation_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations per encounter, joining on the encounter reference in their JSON."""
    extracts = Extracts(spark, data_dir)
    return encounters.build_observation_facts(
        extracts.history("Encounter"), extracts.history("Observation")
    )


def latest_patient_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's latest and previous numeric value per code and unit."""
    return observations.get_latest_readings(
        Extracts(spark, data_dir).history("Observation")
    )


def condition_prevalence(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute the share of patients with each active diagnosis by gender and age decade."""
    extracts = Extracts(spark, data_dir)
    return conditions.prevalence(
        extracts.history("Patient"), extracts.history("Condition"), year
    )


def encounter_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report encounters, patients and mean duration per month and class, with totals."""
    return encounters.build_volume_rollup(
        Extracts(spark, data_dir).history("Encounter")
    )


def inpatient_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each finished inpatient stay with a 30-day readmission flag."""
    stays = admissions.get_discharges_with_admission_history(
        Extracts(spark, data_dir).history("Encounter")
    )
    return stays.drop("period_start", "admissions_so_far")


def condition_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the patient count and lift for each pair of co-occurring diagnoses."""
    return conditions.compute_co_occurrence(
        Extracts(spark, data_dir).history("Condition")
    )


def patient_link_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group patient records that belong to the same person using the links in their JSON."""
    return patients.assign_link_groups(Extracts(spark, data_dir).history("Patient"))


def encounter_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each encounter to an episode by following parent references to the root."""
    return encounters.resolve_episodes(Extracts(spark, data_dir).history("Encounter"))


def approx_patients_per_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct patients per observation and condition code."""
    histories = Extracts(spark, data_dir).histories("Observation", "Condition")
    return sketches.estimate_patients_per_code(histories)


def approx_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of numeric values per code and unit."""
    return sketches.estimate_value_percentiles(
        Extracts(spark, data_dir).history("Observation")
    )


def approx_active_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per day how many patients had an encounter or observation in the last 30 days."""
    extracts = Extracts(spark, data_dir)
    return sketches.estimate_active_patients(
        extracts.history("Encounter"), extracts.history("Observation")
    )


def approx_dominant_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each table's heavy-hitter subjects, such as monitored or placeholder patients."""
    return sketches.find_dominant_subjects(
        Extracts(spark, data_dir).histories(*CLINICAL_TYPES)
    )
