"""Unit tests for scalar column functions. Malformed inputs are synthetic."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chartlake.functions import times
from chartlake.functions.digests import digest
from chartlake.functions.links import parse_reference_id
from chartlake.functions.quantities import finite_number, to_python_notation
from chartlake.operators.frames import literal_table
from tests.support import utc, values


@pytest.fixture(scope="module")
def apply(spark):
    def evaluate(column_fn, inputs, data_type="string"):
        df = literal_table(spark, {"value": data_type}, [(value,) for value in inputs])
        return dict(values(df, "value", column_fn(F.col("value")).alias("result")))

    return evaluate


def test_clinical_time_parses_to_utc_timestamp(apply):
    expected = {
        "2025-03-09T02:30:00Z": utc("2025-03-09T02:30"),
        "2025-03-09T02:30:00": utc("2025-03-09T02:30"),
        "2025-03-09T02:30": utc("2025-03-09T02:30"),
        "2025-03-09T02": utc("2025-03-09T02:00"),
        "2025-03-09T02:30+02:00": utc("2025-03-09T00:30"),
        "2025-03-09T02:30:00-0530": utc("2025-03-09T08:00"),
        "2025-03-09T02:30:00.9999999Z": utc("2025-03-09T02:30:00.999999"),
        "2025-03-09T02:30:00,5": utc("2025-03-09T02:30:00.5"),
        "2024-02-29": utc("2024-02-29"),
        "2024-2-9": utc("2024-02-09"),
    }
    assert apply(times.clinical_time, expected) == expected


def test_clinical_time_returns_null_for_partial_or_invalid_input(apply):
    inputs = [
        "2024",
        "2024-05",
        "2023-02-29",
        "2024-05-06T24:00:00Z",
        "2024-05-06 10:00:00",
        "",
    ]
    inputs += [
        "2024-05-06T",
        " 2024-05-06",
        "2024-05-06\n",
        "2024-05-06T10:00:00 CET",
        "now",
        None,
    ]
    assert apply(times.clinical_time, inputs) == dict.fromkeys(inputs)


def test_birth_year_requires_valid_date(apply):
    expected = {"1974": 1974, "1974-12": 1974, "2091-04-05": 2091}
    expected |= dict.fromkeys(
        ["1974-13", "1974-02-30", "1974-2-3", "0000", "74", "unknown", None]
    )
    assert apply(times.birth_year, expected) == expected


def test_timestamps_are_formatted_in_utc(apply):
    before_epoch = utc("1969-12-31T23:59:59.5")
    after_midnight = utc("2025-01-01T00:10:00")
    assert apply(times.utc_text, [before_epoch, after_midnight], "timestamp") == {
        before_epoch: "1969-12-31 23:59:59.5",
        after_midnight: "2025-01-01 00:10:00",
    }
    assert apply(times.utc_date, [before_epoch, after_midnight], "timestamp") == {
        before_epoch: date(1969, 12, 31),
        after_midnight: date(2025, 1, 1),
    }
    assert apply(times.utc_digits, [before_epoch], "timestamp") == {
        before_epoch: "19691231235959"
    }


def test_finite_number_parses_only_finite_decimals(apply):
    expected = {"5": 5.0, " -.5 ": -0.5, "+5.": 5.0, "1e-05": 1e-05}
    expected |= dict.fromkeys(
        ["1e999", "NaN", "Infinity", "1d", "0x1p3", "12,5", "<0.5", "", None]
    )
    assert apply(finite_number, expected) == expected


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.integers(-99_999, 99_999), st.integers(-20, 11)), min_size=50)
)
def test_to_python_notation_matches_float_repr(apply, parts):
    numbers = [float(f"{digits}e{exponent}") for digits, exponent in parts] + [
        1e-05,
        1e7,
        1e16,
    ]
    with_exponent = [
        number for number in numbers if number and not 1e-3 <= abs(number) < 1e7
    ]
    formatted = apply(
        lambda value: to_python_notation(value.cast("string")), with_exponent, "double"
    )
    assert formatted == {number: repr(number) for number in with_exponent}


def test_parse_reference_id_requires_exact_type_prefix(apply):
    expected = {
        "Patient/7": "7",
        "Patient/7/_history/1": "7/_history/1",
        "Patient/": "",
    }
    expected |= dict.fromkeys(
        ["patient/7", "Group/7", "https://clinic.example/Patient/7", None]
    )
    assert apply(lambda _: parse_reference_id("value", "Patient"), expected) == expected


def test_digest_distinguishes_null_positions(spark):
    df = literal_table(
        spark, {"a": "string", "b": "string"}, [("x", None), (None, "x")]
    )
    assert df.select(digest("a", "b")).distinct().count() == 2
