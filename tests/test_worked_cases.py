"""Tests for audits and analytics against hand-computed results. All patient data is synthetic."""

from datetime import date

from chartlake.analytics.admissions import get_discharges_with_admission_history
from chartlake.analytics.conditions import compute_co_occurrence, prevalence
from chartlake.audit.history import build_change_log
from chartlake.audit.integrity import find_version_chain_violations
from chartlake.raw.run_log import daily_health
from chartlake.schemas import RUN_LOG_SCHEMA
from tests.support import history, june, table, utc, values, make_version_row


def make_condition_row(id, patient_id, code, status="active", **overrides):
    fields = {
        "subject_reference": patient_id and f"Patient/{patient_id}",
        "clinical_status": status,
    }
    return make_version_row("Condition", id, code_code=code, **fields, **overrides)


def test_readmission_starts_after_discharge_and_within_720_hours(spark):
    def make_encounter_row(id, start, end, status="finished"):
        period = {
            "period_start": utc(f"2025-{start}"),
            "period_end": end and utc(f"2025-{end}"),
        }
        fields = {"class_code": "IMP", "status": status, "subject_reference": id[0]}
        return make_version_row("Encounter", id, **period, **fields)

    encounters_df = history(
        spark,
        make_encounter_row("a1", "01-01", "01-02"),
        make_encounter_row("a2", "02-01", None, "in-progress"),
        make_encounter_row("b1", "01-01", "01-02"),
        make_encounter_row("b2", "02-01T00:00:00.000001", None, "in-progress"),
        make_encounter_row("c1", "01-01", "01-05"),
        make_encounter_row("c2", "01-05", None, "in-progress"),
        make_encounter_row("c3", "01-06", None, "cancelled"),
        make_encounter_row("c5", "01-07", None, "in-progress"),
        make_encounter_row("c4", "01-07", "01-06"),
    )
    assert values(
        get_discharges_with_admission_history(encounters_df),
        "encounter_id",
        "next_encounter_id",
        "readmitted",
    ) == [
        ("a1", "a2", True),
        ("b1", "b2", False),
        ("c1", "c4", True),
    ]


def test_co_occurrence_counts_each_patient_once(spark):
    rows = [
        make_condition_row(None, patient_id, code)
        for patient_id, code in "pA pA pB qA qB rA sC".split()
    ]
    rows += [
        make_condition_row("x", "r", "B", valid_to=june(1)),
        make_condition_row("y", None, "B"),
    ]
    assert values(compute_co_occurrence(history(spark, *rows))) == [
        ("A", "B", 2, 3, 2, 2 * 4 / (3 * 2))
    ]


def test_prevalence_counts_active_diagnoses_of_known_patients_per_cohort(spark):
    birth_dates = {
        "a": "1985",
        "b": "1976-12-31",
        "c": "1986-01",
        "d": "2030",
        "e": "1985-02-30",
    }
    patient_rows = (
        make_version_row("Patient", id, birth_date=birth_date)
        for id, birth_date in birth_dates.items()
    )
    conditions_df = history(
        spark,
        make_condition_row("1", "a", "X"),
        make_condition_row("2", "a", "X"),
        make_condition_row("3", "b", "X"),
        make_condition_row("3", "b", "X", "resolved", valid_from=date(2024, 2, 1)),
        make_condition_row("4", "c", "X"),
        make_condition_row("5", "d", "X"),
        make_condition_row("6", "nobody", "X"),
        make_condition_row(None, "e", "X"),
    )
    assert values(prevalence(history(spark, *patient_rows), conditions_df, 2025)) == [
        ("X", None, 30, 1, 1, 1.0),
        ("X", None, 40, 1, 2, 0.5),
        ("X", None, None, 1, 2, 0.5),
    ]


def test_version_chain_audit_allows_same_day_versions_and_flags_gaps_overlaps_and_duplicates(
    spark,
):
    chains = {
        "sound": [(1, 2), (2, 2), (2, None)],
        "gap": [(1, 2), (3, 4)],
        "open": [(1, None), (2, None), (2, None)],
        None: [(1, None), (1, None)],
    }
    rows = (
        make_version_row("Patient", id, june(start), end and june(end))
        for id, chain in chains.items()
        for start, end in chain
    )
    violations_df = find_version_chain_violations({"Patient": history(spark, *rows)})
    assert values(violations_df, "id", "problem", "occurrences") == [
        ("gap", "gap", 1),
        ("gap", "no_current", 1),
        ("open", "many_current", 3),
        ("open", "overlap", 1),
        ("open", "repeated_row", 1),
        (None, "null_id", 2),
    ]


def test_change_log_flags_reversals_to_earlier_values_including_null(
    spark, as_if_large
):
    cities = [
        (1, None),
        (2, "Elm"),
        (2, "Elm"),
        (2, "Fir"),
        (3, None),
        (4, "Elm"),
        (5, "Elm"),
    ]
    rows = (
        make_version_row("Patient", "a", june(day), address_city=city)
        for day, city in cities
    )
    change_log_df = build_change_log(history(spark, *rows), ["address_city"])
    assert values(
        change_log_df,
        "version_number",
        "old_value",
        "new_value",
        "changed_on",
        "is_reversal",
    ) == [
        (2, None, "Elm", june(2), False),
        (3, "Elm", "Fir", june(2), False),
        (4, "Fir", None, june(3), True),
        (5, None, "Elm", june(4), True),
    ]


def test_daily_health_includes_days_without_runs_and_treats_empty_runs_as_no_data(
    spark,
):
    runs = [
        ("01T23:59", 0),
        ("02T00:00", 7),
        ("02T00:00", 7),
        ("02T00:00", 1),
        ("05T12:00", 0),
    ]
    log_rows = [
        {
            "log_id": "a",
            "resource": "Patient",
            "logged_at": utc(f"2025-06-{logged_at}"),
            "record_count": count,
        }
        for logged_at, count in runs
    ]
    assert values(
        daily_health(table(spark, RUN_LOG_SCHEMA, log_rows)).drop("resource")
    ) == [
        (june(1), 1, 1, 0, None),
        (june(2), 2, 0, 8, 0),
        (june(3), 0, 0, 0, 1),
        (june(4), 0, 0, 0, 2),
        (june(5), 1, 1, 0, 3),
    ]
