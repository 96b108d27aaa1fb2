"""Test audits not covered by reference SQL. All patient data is synthetic."""

import json

from chartlake.audit import queries
from chartlake.audit.payloads import count_column_drift
from chartlake.schemas import FLAT_COLUMNS
from tests.support import history, values, make_version_row


def test_sample_history_tables_have_no_column_drift(spark, data_root):
    drift = values(queries.flat_column_drift(spark, str(data_root / "sf0.1")))
    assert len(drift) == sum(map(len, FLAT_COLUMNS.values()))
    assert all(checked > 0 and differing == 0 for *_, checked, differing in drift)


def test_drift_is_counted_per_column(spark):
    payload = json.dumps({"gender": "male", "name": [{"given": ["Bo"]}]})
    history_df = history(
        spark,
        make_version_row(
            "Patient", "a", raw_json=payload, gender="male", name_given=["Bo"]
        ),
        make_version_row(
            "Patient", "b", raw_json=payload, gender="Male", name_given=["Bo"]
        ),
        make_version_row("Patient", None, raw_json=payload, birth_date="1980"),
    )
    drift_df = count_column_drift(history_df, "Patient").filter("differing_rows > 0")
    assert values(drift_df) == [
        ("birth_date", 3, 1),
        ("gender", 3, 2),
        ("name_given", 3, 1),
    ]


def test_version_report_is_sorted_by_id_and_version(spark, awkward_dir, as_if_large):
    report = queries.version_history_report(spark, awkward_dir).collect()
    sort_keys = [(row.id.encode(), row.version_number) for row in report]
    assert sort_keys == sorted(sort_keys)
