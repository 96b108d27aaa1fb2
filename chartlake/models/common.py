"""Shared model utilities: patient features, a temporal train/test split and logistic regression."""

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions.links import patient_reference
from chartlake.functions.times import age_in, utc_date
from chartlake.operators.skew import HotKeys, salted_join
from chartlake.versions import current_records

log = logging.getLogger(__name__)

MAX_AGE = 120

# Light regularization keeps the weights finite when a feature perfectly separates the classes.
_REG_PARAM = 0.003


def with_age(stays: DataFrame, patients: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Add the subject's ``age`` in the year of ``period_start``; null if unknown or implausible."""
    birth_dates = current_records(patients, "birth_date").select(
        patient_reference().alias("subject_reference"), "birth_date"
    )
    age = age_in(F.year(utc_date("period_start")))
    joined = salted_join(stays, birth_dates, ["subject_reference"], "left", hot_keys)
    return joined.withColumn("age", F.when(age.between(0, MAX_AGE), age)).drop(
        "birth_date"
    )


def data_split(timestamp_col: str, test_from: date) -> Column:
    """Label rows ``train`` before a UTC date, otherwise ``test``, for out-of-time evaluation."""
    return (
        F.when(utc_date(timestamp_col) < test_from, "train")
        .otherwise("test")
        .alias("data_split")
    )


def fit_logistic_regression(
    train_df: DataFrame, features: Mapping[str, Column], label_col: str
) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression.

    Null features are treated as 0. If either class is missing from the training data, no model is
    fitted and the probability is the Laplace-smoothed positive rate.
    """
    values = [F.zeroifnull(feature.cast("double")) for feature in features.values()]
    total, positives = train_df.agg(F.count("*"), F.count_if(label_col)).first()
    if positives in (0, total):
        return F.lit((positives + 1) / (total + 2))

    labelled = train_df.select(
        array_to_vector(F.array(*values)), F.col(label_col).cast("double")
    )
    estimator = LogisticRegression(regParam=_REG_PARAM, tol=1e-4)
    model = estimator.fit(labelled.toDF("features", "label"))
    weights = model.coefficients.toArray().tolist()
    terms = (value * weight for value, weight in zip(values, weights, strict=True))
    log.info("weights for %s: %s", label_col, dict(zip(features, weights, strict=True)))
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
