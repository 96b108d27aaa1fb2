"""Length-of-stay prediction from encounter class and patient age.

Durations range from minutes to weeks and are long-tailed, so the model predicts medians, which
minimise the absolute error. It uses the median per class and age band, falling back to the class
median and then to the overall median.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.analytics.admissions import IS_COMPLETED
from chartlake.functions.times import hours_between
from chartlake.models.common import data_split, with_age
from chartlake.operators.skew import salted_join
from chartlake.sources.scratch import materialize
from chartlake.versions import current_records, hot_subjects

AGE_BAND_YEARS = 10

# Minimum sample size for a median. Smaller groups fall back to the next coarser median.
MIN_ENCOUNTERS = 8


def predict_length_of_stay(
    encounters: DataFrame, patients: DataFrame, test_from: date
) -> DataFrame:
    """Return actual and predicted hours per finished encounter, training before ``test_from``."""
    columns = (
        "status",
        "class_code",
        "subject_reference",
        "period_start",
        "period_end",
    )
    finished = current_records(encounters, *columns).filter(IS_COMPLETED)
    examples = materialize(
        with_age(finished, patients, hot_subjects(encounters)).select(
            F.col("id").alias("encounter_id"),
            data_split("period_start", test_from),
            hours_between("period_start", "period_end").alias("actual_hours"),
            F.coalesce(F.upper(F.trim("class_code")), F.lit("")).alias("care_class"),
            F.coalesce(F.floor(F.col("age") / AGE_BAND_YEARS), F.lit(-1)).alias(
                "age_band"
            ),
        )
    )
    medians = _fit_medians(examples.filter("data_split = 'train'"))
    return _apply_medians(examples, medians).select(
        "encounter_id", "data_split", "actual_hours", "predicted_hours"
    )


def _fit_medians(examples: DataFrame) -> DataFrame:
    """Compute median hours rolled up by class and age band; null means all classes or all ages."""
    group_stats = examples.rollup("care_class", "age_band").agg(
        F.percentile_approx("actual_hours", 0.5).alias("hours"),
        F.count("*").alias("support"),
    )
    medians = group_stats.filter(
        (F.col("support") >= MIN_ENCOUNTERS) | F.isnull("care_class")
    )
    return materialize(medians.drop("support"))


def _apply_medians(examples: DataFrame, medians: DataFrame) -> DataFrame:
    """Add ``predicted_hours``, resolving medians per group so encounters are joined only once."""
    group_keys = ["care_class", "age_band"]
    overall = (
        medians.filter("care_class IS NULL").agg(F.zeroifnull(F.max("hours"))).scalar()
    )
    per_class = medians.filter("age_band IS NULL").selectExpr(
        "care_class", "hours AS class_hours"
    )
    predictions = (
        examples.select(*group_keys)
        .distinct()
        .join(medians, group_keys, "left")
        .join(per_class, "care_class", "left")
        .select(
            *group_keys,
            F.coalesce("hours", "class_hours", overall).alias("predicted_hours")
        )
    )
    return salted_join(examples, materialize(predictions), group_keys)
