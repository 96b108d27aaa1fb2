"""Entry points that fit and apply the models on a directory of extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chartlake.gold.queries import REPORT_YEAR
from chartlake.models.duplicates import find_duplicate_candidates
from chartlake.models.length_of_stay import predict_length_of_stay
from chartlake.models.readmission import score_discharges
from chartlake.models.segments import segment_patients
from chartlake.sources.extracts import Extracts

TEST_FROM = date(2025, 1, 1)
OUTCOMES_KNOWN_UNTIL = date(2025, 5, 1)


def encounter_length_model(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Train a length-of-stay model on past encounters and predict for the train and test splits."""
    extracts = Extracts(spark, data_dir)
    return predict_length_of_stay(
        extracts.history("Encounter"), extracts.history("Patient"), test_from
    )


def readmission_risk_model(
    spark: SparkSession,
    data_dir: str,
    test_from: date = TEST_FROM,
    until: date = OUTCOMES_KNOWN_UNTIL,
) -> DataFrame:
    """Train a 30-day readmission model and score each inpatient stay."""
    extracts = Extracts(spark, data_dir)
    return score_discharges(
        extracts.history("Encounter"), extracts.history("Patient"), test_from, until
    )


def patient_segments(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Cluster patients into five segments by age and healthcare utilisation."""
    return segment_patients(Extracts(spark, data_dir).histories(), year)


def duplicate_patient_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of patient records that are likely duplicates but are not yet linked."""
    return find_duplicate_candidates(Extracts(spark, data_dir).history("Patient"))
