"""Test that models beat their baselines on held-out data and handle edge-case or empty input."""

import json
from collections import defaultdict
from datetime import date, timedelta
from random import Random
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartlake.analytics.patients import assign_link_groups
from chartlake.analytics.queries import inpatient_readmissions, patient_overview
from chartlake.models import duplicates, queries
from chartlake.models.duplicates import find_duplicate_candidates
from chartlake.models.length_of_stay import predict_length_of_stay
from chartlake.models.readmission import score_discharges
from chartlake.models.segments import segment_patients
from chartlake.queries import get_query_sql
from chartlake.sources.extracts import Extracts
from tests.support import (
    assert_same_rows,
    history,
    run_sql,
    utc,
    values,
    make_version_row,
)

COUNT_COLUMNS = ["encounter_count", "observation_count", "condition_count"]


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(params=["awkward", "empty"])
def unusual_dir(request, as_if_large):
    return request.getfixturevalue(f"{request.param}_dir")


def split(df):
    pdf = df.toArrow().to_pandas()
    return pdf[pdf.data_split == "train"], pdf[pdf.data_split == "test"]


def test_length_of_stay_beats_median_baseline_on_test_split(spark, large_dir):
    train, test = split(queries.encounter_length_model(spark, large_dir))
    baseline_mae = (test.actual_hours - train.actual_hours.median()).abs().mean()
    assert (test.actual_hours - test.predicted_hours).abs().mean() <= 0.5 * baseline_mae


def test_length_of_stay_does_not_leak_test_end_times(spark, sample_dir):
    extracts = Extracts(spark, sample_dir)
    encounters = extracts.history("Encounter")
    end = F.col("period_end")
    is_test = (F.col("period_start") >= utc("2025-01-01")) & (
        end >= F.col("period_start")
    )
    delayed_end = F.when(is_test, end + F.expr("INTERVAL 900 HOURS")).otherwise(end)
    original_df, perturbed_df = (
        predict_length_of_stay(df, extracts.history("Patient"), queries.TEST_FROM).drop(
            "actual_hours"
        )
        for df in (encounters, encounters.withColumn("period_end", delayed_end))
    )
    assert values(original_df) == values(perturbed_df)


def test_length_of_stay_is_predicted_for_every_finished_encounter(spark, unusual_dir):
    expected_sql = """
        SELECT id AS encounter_id,
               if(period_start < TIMESTAMPTZ '2025-01-01 00:00:00Z', 'train', 'test') AS data_split,
               (epoch_us(period_end) - epoch_us(period_start)) / 3600e6 AS actual_hours
        FROM encounter_history
        WHERE is_current AND id IS NOT NULL
        QUALIFY status = 'finished' AND period_end >= period_start AND row_number() OVER (
            PARTITION BY id ORDER BY valid_from DESC, extraction_timestamp DESC, raw_json DESC) = 1
    """
    result = queries.encounter_length_model(spark, unusual_dir).toArrow()
    assert_same_rows(
        result.drop_columns("predicted_hours"), run_sql(unusual_dir, expected_sql)
    )
    assert all(
        0 <= hours < float("inf") for hours in result["predicted_hours"].to_pylist()
    )


def test_readmission_risk_meets_auc_threshold_on_test_split(spark, large_dir):
    _, test = split(queries.readmission_risk_model(spark, large_dir))
    positive_scores = test.risk[test.readmitted]
    negative_scores = test.risk[~test.readmitted]
    area_under_curve = (
        positive_scores.to_numpy()[:, None] > negative_scores.to_numpy()
    ).mean()
    assert area_under_curve >= 0.7


def test_readmission_risk_does_not_leak_future_encounters(spark, sample_dir):
    extracts = Extracts(spark, sample_dir)
    encounters = extracts.history("Encounter")
    future_ids = encounters.where(F.col("period_start") >= utc("2025-03-01")).select(
        "id"
    )
    with_future_df, without_future_df = (
        score_discharges(
            df, extracts.history("Patient"), queries.TEST_FROM, date(2025, 3, 1)
        )
        for df in (encounters, encounters.join(future_ids, "id", "left_anti"))
    )
    expected_risks = dict(values(without_future_df, "encounter_id", "risk"))
    assert dict(values(with_future_df, "encounter_id", "risk")) == pytest.approx(
        expected_risks
    )


def test_readmission_risk_is_scored_for_every_discharge(spark, unusual_dir):
    expected_sql = f"""
        SELECT encounter_id,
               if(period_end < TIMESTAMPTZ '2025-01-01 00:00:00Z', 'train', 'test') AS data_split,
               readmitted
        FROM ({get_query_sql(inpatient_readmissions)})
        WHERE period_end < TIMESTAMPTZ '2025-05-01 00:00:00Z'"""
    result = queries.readmission_risk_model(spark, unusual_dir).toArrow()
    assert_same_rows(result.drop_columns("risk"), run_sql(unusual_dir, expected_sql))
    assert all(0 <= risk <= 1 for risk in result["risk"].to_pylist())


def test_five_segments_explain_most_variance(spark, large_dir):
    pdf = queries.patient_segments(spark, large_dir).toArrow().to_pandas()
    features = np.log1p(pdf[COUNT_COLUMNS]).assign(age=pdf.age)
    features = (features - features.mean()) / features.std()
    residuals = features - features.groupby(pdf.segment).transform("mean")
    assert set(pdf.segment) == set(range(5))
    assert (residuals**2).to_numpy().sum() <= 0.3 * (features**2).to_numpy().sum()
    assert pdf.groupby(["age", *COUNT_COLUMNS]).segment.nunique().max() == 1


def test_segment_is_assigned_to_every_patient_with_valid_age(spark, unusual_dir):
    expected_sql = f"""
        SELECT patient_id, age, {", ".join(COUNT_COLUMNS)}
        FROM ({get_query_sql(patient_overview)})
        WHERE age BETWEEN 0 AND 120"""
    result = queries.patient_segments(spark, unusual_dir).toArrow()
    assert_same_rows(result.drop_columns("segment"), run_sql(unusual_dir, expected_sql))
    assert set(result["segment"].to_pylist()) <= set(range(5))


def test_identical_patients_share_one_segment(spark, empty_dir):
    patients = history(
        spark, *(make_version_row("Patient", id, birth_date="1980") for id in "abc")
    )
    histories = Extracts(spark, empty_dir).histories() | {"Patient": patients}
    assert values(segment_patients(histories, 2025), "segment") == [(0,)] * 3


def test_matching_recovers_held_out_links(spark, large_dir):
    patients = Extracts(spark, large_dir).history("Patient")
    linked_df = assign_link_groups(patients).where("group_size > 1")
    group_by_id = dict(values(linked_df, "patient_id", "group_id"))
    held_out_groups = set(sorted(set(group_by_id.values()))[::3])
    held_out_ids = {
        id for id, group_id in group_by_id.items() if group_id in held_out_groups
    }
    masked_json = F.when(F.col("id").isin(*held_out_ids), "{}").otherwise(
        F.col("raw_json")
    )
    candidates = values(
        find_duplicate_candidates(patients.withColumn("raw_json", masked_json))
    )

    # Matches are transitive: two records also match if both are candidate duplicates of a third.
    clusters = defaultdict(set)
    for left_id, right_id, *_ in candidates:
        merged = clusters[left_id] | clusters[right_id] | {left_id, right_id}
        clusters.update(dict.fromkeys(merged, merged))
    recovered = [
        id
        for id in held_out_ids
        if group_by_id[id] in map(group_by_id.get, clusters[id] - {id})
    ]
    assert len(recovered) >= 0.8 * len(held_out_ids)


def make_patient_row(patient_id, family, given, birth_date, city=None, link=None):
    links = [{"other": {"reference": f"Patient/{link}"}}] if link else []
    fields = {
        "name_family": family,
        "name_given": [given],
        "birth_date": birth_date,
        "address_city": city,
    }
    return make_version_row(
        "Patient", patient_id, raw_json=json.dumps({"link": links}), **fields
    )


def test_matching_precision_and_recall_on_synthetic_patients(spark):
    """Use synthetic ground truth: one person can span link groups, so links can't measure precision."""
    rng = Random(5)

    def make_word_sampler(size):
        words = ["".join(rng.choices(ascii_lowercase, k=7)) for _ in range(size)]
        return lambda: words[int(size * rng.random() ** 2)]

    family = make_word_sampler(1500)
    given = make_word_sampler(400)
    city = make_word_sampler(100)
    rows = []
    for person in range(3000):
        fields = [
            family(),
            given(),
            str(date(1940, 1, 1) + timedelta(rng.randrange(25_000))),
        ]
        fields.append(city())
        rows.append(make_patient_row(f"a{person}", *fields))
        if person < 300:
            perturbed_index = rng.randrange(4)
            fields[perturbed_index] = [fields[0][1:], None, fields[2][:4], city()][
                perturbed_index
            ]
            link = f"a{person}" if person >= 100 else None
            rows.append(make_patient_row(f"b{person}", *fields, link))

    candidates = values(find_duplicate_candidates(history(spark, *rows)))
    true_positives = sum(
        left_id[1:] == right_id[1:] for left_id, right_id, *_ in candidates
    )
    assert true_positives >= 0.95 * len(candidates)
    assert true_positives >= 90


def test_shared_placeholder_name_does_not_match(spark, as_if_large):
    """Use synthetic data: 20 patients registered twice and 60 unrelated patients named Doe."""
    rows = [
        make_patient_row(f"x{n}", "Doe", "Kim", f"{1930 + n}-0{n % 9 + 1}-11")
        for n in range(60)
    ]
    for n in range(20):
        person = (f"Family{n}", f"Given{n}", f"{1950 + n}-03-04")
        rows.append(make_patient_row(f"a{n}", *person))
        rows.append(make_patient_row(f"b{n}", *person, link=f"a{n}" if n else None))
    candidates = find_duplicate_candidates(history(spark, *rows))
    assert values(candidates, "patient_id", "duplicate_of") == [("b0", "a0")]


@pytest.mark.parametrize("stranger", ["0", "z"])
def test_matching_uses_alternate_names_regardless_of_unrelated_patient_id(
    spark, stranger
):
    """Use synthetic data: one pair differs by a typo and another matches through a maiden name."""
    rng, rows = Random(2), []
    for n in range(60):
        family, given = ("".join(rng.choices(ascii_lowercase, k=8)) for _ in range(2))
        person = (family, given, f"{1930 + n}-03-04")
        rows += [
            make_patient_row(f"a{n}", *person),
            make_patient_row(f"b{n}", *person, link=f"a{n}"),
        ]
    rows += [make_patient_row("p", "Marlowe", "Kim", "1999-01-01")]
    rows += [make_patient_row("q", "Marlow", "Kim", "1999-01-01")]
    rows += [make_patient_row(stranger, "Quist", "Kim", "1999-01-01")]
    names_json = json.dumps({"name": [{"family": "Ashby"}, {"family": "Vantongeren"}]})
    rows += [
        make_patient_row("r", "Ashby", "Lou", "2001-02-02") | {"raw_json": names_json}
    ]
    rows += [make_patient_row("s", "Vantongeren", "Lou", "2001-02-02")]
    candidates = find_duplicate_candidates(history(spark, *rows))
    actual = values(candidates, "patient_id", "duplicate_of", "differs")
    assert actual == [("q", "p", "family"), ("s", "r", "")]


def make_skewed_patient_rows():
    """Generate 200 linked patient pairs with a typo and 60 patients differing only in family name."""
    rng, rows = Random(3), []

    def make_word():
        return "".join(rng.choices(ascii_lowercase, k=9))

    for n in range(200):
        family, given, *rest = (
            make_word(),
            make_word(),
            f"{1900 + n % 90}-03-{10 + n % 19}",
            make_word(),
        )
        misspelled = (family[1:], given) if n % 2 else (family, given[1:])
        rows.append(make_patient_row(f"a{n}", family, given, *rest))
        rows.append(make_patient_row(f"b{n}", *misspelled, *rest, link=f"a{n}"))
    family_by_id = {f"x{n}": make_word() for n in range(58)} | {
        "p": "Marlowe",
        "q": "Marlow",
    }
    return rows + [
        make_patient_row(*item, "Kim", "1999-01-01", "Leeds")
        for item in family_by_id.items()
    ]


def test_matching_detects_typo_in_block_spanning_multiple_tasks(spark):
    candidates = find_duplicate_candidates(history(spark, *make_skewed_patient_rows()))
    assert values(candidates, "patient_id", "duplicate_of", "differs") == [
        ("q", "p", "family")
    ]


def test_blocking_matches_all_pairs_scoring(spark, monkeypatch):
    """Use synthetic data in which the last two patients have no exactly matching field."""
    rows = make_skewed_patient_rows()
    rows += [make_patient_row("r", "Vantongeren", "Louisa", "2001-02-02")]
    rows += [make_patient_row("s", "Vantongern", "Luisa", None)]
    patients = history(spark, *rows)
    actual = values(find_duplicate_candidates(patients))

    def generate_all_pairs(profiles, *_):
        left, right = (
            profiles.select(duplicates._profile_struct(name))
            for name in ("own", "other")
        )
        return left.crossJoin(right).where("own.profile <= other.profile")

    monkeypatch.setattr(duplicates, "_candidates", generate_all_pairs)
    assert actual == values(find_duplicate_candidates(patients))
    assert [pair[:2] for pair in actual] == [("q", "p"), ("s", "r")]


def test_candidates_are_unique_ordered_pairs_with_valid_probability(spark, unusual_dir):
    candidates = values(queries.duplicate_patient_matching(spark, unusual_dir))
    assert len({(id, other_id) for id, other_id, *_ in candidates}) == len(candidates)
    assert all(
        other_id < id and 0.5 <= probability <= 1
        for id, other_id, probability, _ in candidates
    )
