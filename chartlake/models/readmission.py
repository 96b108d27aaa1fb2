"""30-day readmission risk scoring at discharge."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.analytics.admissions import get_discharges_with_admission_history
from chartlake.functions.times import hours_between, utc_date
from chartlake.models.common import data_split, fit_logistic_regression, with_age
from chartlake.sources.scratch import materialize
from chartlake.versions import hot_subjects


def score_discharges(
    encounters: DataFrame, patients: DataFrame, test_from: date, until: date
) -> DataFrame:
    """Return the outcome and predicted ``risk`` for every stay that ended before ``until``.

    The model is trained on stays that ended before ``test_from`` and uses only features known at
    discharge. ``until`` should be 30 days before the end of the data, so that outcomes are final.
    """
    stays = get_discharges_with_admission_history(encounters).filter(
        utc_date("period_end") < until
    )
    examples = materialize(
        with_age(stays, patients, hot_subjects(encounters)).select(
            "encounter_id",
            data_split("period_end", test_from),
            "readmitted",
            "age",
            "admissions_so_far",
            hours_between("period_start", "period_end").alias("hours"),
        )
    )
    features = {
        "age": F.col("age"),
        "age is unknown": F.isnull("age"),
        "first admission": F.col("admissions_so_far") == 1,
        "admissions so far": F.log("admissions_so_far"),
        "length of stay": F.log1p("hours"),
    }
    risk = fit_logistic_regression(
        examples.filter("data_split = 'train'"), features, "readmitted"
    )
    return examples.select(
        "encounter_id", "data_split", "readmitted", risk.alias("risk")
    )
