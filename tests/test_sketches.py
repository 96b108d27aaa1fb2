"""Tests that sketch estimates stay within their documented error bounds."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from chartlake.analytics import queries, sketches
from chartlake.schemas import CLINICAL_TYPES
from chartlake.sources.extracts import Extracts
from tests.support import run_sql, values


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, data_root):
    if request.param == "sample":
        return str(data_root / "sf0.1")
    return request.getfixturevalue(f"{request.param}_dir")


def get_current_records(spark, data_dir, resource, *columns):
    return values(
        Extracts(spark, data_dir).history(resource).filter("is_current"), *columns
    )


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_patients_per_code(spark, data_dir):
    groups = defaultdict(list)
    for resource in ("Observation", "Condition"):
        for code, subject in get_current_records(
            spark, data_dir, resource, "code_code", "subject_reference"
        ):
            groups[resource, code].append(subject)
    result = values(queries.approx_patients_per_code(spark, data_dir))
    assert len(result) == len(groups)
    for resource, code, record_count, patient_estimate in result:
        assert record_count == len(groups[resource, code])
        assert is_close(patient_estimate, len(set(groups[resource, code]) - {None}))


def test_value_percentiles(spark, data_dir):
    sorted_values_sql = """
        SELECT code_code, value_unit, list(number ORDER BY number) AS numbers
        FROM (SELECT *, try_cast(value_quantity AS DOUBLE) AS number FROM observation_history)
        WHERE is_current AND isfinite(number)
        GROUP BY ALL"""
    rows = map(dict.values, run_sql(data_dir, sorted_values_sql).to_pylist())
    groups = {(code, unit): numbers for code, unit, numbers in rows}
    result = values(queries.approx_value_percentiles(spark, data_dir))
    assert len(result) == len(groups)
    for code, unit, count, *percentiles in result:
        assert count == len(groups[code, unit]) and percentiles == sorted(percentiles)
        for quantile, estimate in zip((0.05, 0.5, 0.95), percentiles, strict=True):
            min_rank = math.floor((quantile - 0.01) * count)
            max_rank = math.ceil((quantile + 0.01) * count)
            assert estimate in groups[code, unit][max(min_rank, 1) - 1 : max_rank]


def test_active_patients(spark, data_dir):
    subjects_by_day = defaultdict(list)
    for resource, time_column in (
        ("Encounter", "period_start"),
        ("Observation", "effective_datetime"),
    ):
        for subject, timestamp in get_current_records(
            spark, data_dir, resource, "subject_reference", time_column
        ):
            if subject is not None and timestamp is not None:
                subjects_by_day[timestamp.date()].append(subject)
    result = values(queries.approx_active_patients(spark, data_dir))
    assert [row[0] for row in result] == sorted(subjects_by_day)
    for day, activity_count, patient_estimate in result:
        active_subjects = set().union(
            *(subjects_by_day.get(day - timedelta(offset), ()) for offset in range(30))
        )
        assert activity_count == len(subjects_by_day[day]) and is_close(
            patient_estimate, len(active_subjects)
        )


def test_dominant_subjects(spark, data_dir):
    result = values(queries.approx_dominant_subjects(spark, data_dir))
    for resource, df in Extracts(spark, data_dir).histories(*CLINICAL_TYPES).items():
        exact_counts = Counter(
            subject for (subject,) in values(df.select("subject_reference").dropna())
        )
        total = exact_counts.total()
        heavy_hitters = {
            subject: counts
            for row_resource, subject, *counts in result
            if row_resource == resource
        }
        assert {
            subject for subject in exact_counts if exact_counts[subject] >= 0.01 * total
        } <= set(heavy_hitters)
        for subject, (estimate, total_rows) in heavy_hitters.items():
            assert total_rows == total and exact_counts[subject] >= 0.005 * total
            assert abs(estimate - exact_counts[subject]) <= 0.005 * total


def test_sketches_stay_accurate_when_cardinality_far_exceeds_capacity(spark):
    subject_expr = "CASE WHEN id % 100 = 0 THEN 'heavy' WHEN id % 250 = 1 THEN 'light' ELSE id || '' END"
    df = spark.range(600_000, numPartitions=300).selectExpr(
        f"{subject_expr} AS subject_reference", "true AS is_current", "'C' AS code_code"
    )
    ((_, subject, estimate, _),) = values(
        sketches.find_dominant_subjects({"Condition": df})
    )
    assert subject == "heavy" and abs(estimate - 6000) <= 3000
    ((*_, patient_estimate),) = values(
        sketches.estimate_patients_per_code({"Condition": df})
    )
    assert is_close(patient_estimate, 591_602)
