"""Tests for migrating legacy history and purging expired patients. All data is synthetic."""

import json
from datetime import date

import pytest

from chartlake.silver import queries
from chartlake.silver.retention import PurgeStats, purge_expired
from chartlake.silver.takeover import DriftStats, migrate_legacy_history
from tests.support import (
    history,
    june,
    make_bronze_row,
    loads,
    values,
    make_version_row,
)


def test_migration_tolerates_format_differences_only_for_json_numbers(spark, lake):
    cases = [
        (12, "12.0"),
        (1e-05, "1.0E-5"),
        (12, "+12"),
        ("12", "12.0"),
        (0, "0"),
        ("<1", None),
    ]
    rows = [
        make_version_row(
            "Observation",
            f"o{index}",
            valid_to=june(1) if index == 2 else None,
            raw_json=json.dumps(
                {"id": f"O{index}", "valueQuantity": {"value": json_value}}
            ),
            value_quantity=legacy_value,
        )
        for index, (json_value, legacy_value) in enumerate(cases)
    ]
    table = lake.silver("Observation")
    drift = migrate_legacy_history(table, history(spark, *rows), "Observation")
    assert (drift["id"], drift["value_quantity"]) == (
        DriftStats(6, 6, 5, 0, 0),
        DriftStats(6, 4, 3, 1, 1),
    )
    migrated_rows = values(table.read(), "id", "value_quantity")
    assert [quantity for _, quantity in migrated_rows] == [
        "12.0",
        "1.0E-5",
        "12",
        "12",
        None,
        "<1",
    ]


def test_drift_detects_null_vs_empty_array_and_element_order(spark, lake):
    patient_json = json.dumps({"name": [{"given": ["Bo", "Al"]}]})
    legacy_df = history(
        spark,
        make_version_row("Patient", None, raw_json="{}"),
        make_version_row(
            "Patient", None, raw_json=patient_json, name_given=["Al", "Bo"]
        ),
        make_version_row(
            "Patient", None, raw_json=patient_json, name_given=["Bo", "Al"]
        ),
    )
    assert migrate_legacy_history(lake.silver("Patient"), legacy_df, "Patient")[
        "name_given"
    ] == DriftStats(3, 2, 2, 1, 0)


@pytest.mark.parametrize("extracts", ["sample", "empty"])
def test_migration_reports_every_compared_column(request, spark, extracts):
    report_df = queries.legacy_history_takeover(
        spark, request.getfixturevalue(f"{extracts}_dir")
    )
    drift_counts = [count for (count,) in values(report_df, "drifted_rows")]
    assert len(drift_counts) == 29 and any(drift_counts) == (extracts == "sample")


def test_purge_physically_deletes_expired_patient_and_is_idempotent(spark, lake):
    def make_row(resource, id, reference=None, ingestion_date="2024-12-31"):
        return make_version_row(
            resource, id, subject_reference=reference, ingestion_date=ingestion_date
        )

    tables = {name: lake.silver(name) for name in ("Patient", "Condition")}
    tables["Patient"].overwrite(
        history(spark, *(make_row("Patient", id) for id in "aabc"))
    )
    references = [
        "https://clinic.example/patient/a/_history/1",
        "Patient/A",
        "Group/a",
        None,
    ]
    conditions = [make_row("Condition", None, reference) for reference in references]
    recent_condition = make_row("Condition", "1", "Patient/b", "2025-01-01")
    tables["Condition"].overwrite(history(spark, *conditions, recent_condition))
    pending_loads = {
        "Condition": loads(
            spark, make_bronze_row("Condition", "2", subject_reference="Patient/c")
        )
    }

    purge_stats = purge_expired(tables, pending_loads, date(2025, 1, 1))
    assert purge_stats == {
        "Patient": PurgeStats(4, 2, 2, 1),
        "Condition": PurgeStats(5, 1, 4, 1),
    }
    on_disk_df = spark.read.parquet(
        tables["Patient"].location.path, recursiveFileLookup=True
    )
    assert values(on_disk_df, "id") == [("b",), ("c",)]
    assert purge_expired(tables, pending_loads, date(2025, 1, 1))[
        "Patient"
    ] == PurgeStats(2, 0, 2, 0)
