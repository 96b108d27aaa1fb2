"""Test resource flattening and date-partitioned bronze loads. All resources are synthetic."""

import json
from dataclasses import replace

import pytest

from chartlake import Lakehouse
from chartlake.bronze.flatten import flatten_entries, flatten
from chartlake.bronze.load import LoadResult, WriteMode, load_pages
from chartlake.bronze.profiles import profile_time_formats
from chartlake.schemas import RESOURCE_TYPES, bronze_columns
from tests.support import bundle, landed, page_path, values


def make_landed_page(spark, resource, *payloads):
    typed_payloads = [{"resourceType": resource} | payload for payload in payloads]
    return landed(spark, {page_path(resource): bundle(*typed_payloads)})


def land_patient_pages(spark, ids_by_day):
    content_by_path = {
        page_path("Patient", day): bundle(
            *({"resourceType": "Patient", "id": id} for id in ids)
        )
        for day, ids in ids_by_day.items()
    }
    return landed(spark, content_by_path)


def get_bronze_patient_ids(lake):
    return "".join(id for (id,) in values(lake.bronze("Patient").read(), "id"))


@pytest.mark.parametrize("resource", RESOURCE_TYPES)
def test_minimal_resource_flattens_to_declared_schema(spark, resource):
    flattened_df = flatten(
        make_landed_page(spark, resource, {"class": None, "code": {"coding": []}}),
        resource,
    )
    assert flattened_df.dtypes == list(bronze_columns(resource).items())
    assert values(flattened_df, "id", "resource_type") == [(None, resource)]


def test_flatten_uses_only_first_name_and_address_entries(spark):
    patient = {
        "name": [{"family": " Ash "}, {"family": "Oak", "given": ["Bo"]}],
        "address": [{"state": "Elm"}, {"city": "Fir"}],
    }
    flattened_df = flatten(make_landed_page(spark, "Patient", patient), "Patient")
    columns = ("name_family", "name_given", "address_city", "address_state")
    assert values(flattened_df, *columns) == [(" Ash ", [], None, "Elm")]
    assert (
        json.loads(flattened_df.first().raw_json)
        == {"resourceType": "Patient"} | patient
    )


def test_keep_decimal_digits_preserves_numeric_literals_in_raw_json(spark, lake):
    expected_quantities = {
        "1.50": "1.5",
        "0.12345678901234567890123": "0.12345678901234568",
        "-2E+3": "-2000.0",
    }
    expected_quantities |= {
        "1e400": "Infinity",
        "1e-400": None,
        "7": "7",
        '"1.50"': "1.50",
    }
    template = r'{"resourceType":"Observation","a":["\":1.10,\\",3,0.10],"valueQuantity":{"value":%s}}'
    entries = ", ".join(
        f'{{"resource": {template % number} }}' for number in expected_quantities
    )
    page_df = landed(
        spark, {page_path("Observation"): f'{{"total": 7.0, "entry": [{entries}]}}'}
    )
    load_pages(
        Lakehouse(spark, replace(lake.config, keep_decimal_digits=True)), page_df
    )
    actual = values(lake.bronze("Observation").read(), "raw_json", "value_quantity")
    assert dict(actual) == {
        template % number: quantity for number, quantity in expected_quantities.items()
    }


def test_keep_digits_still_rejects_malformed_numbers(spark):
    malformed_numbers = [
        "01.5",
        "1.",
        "+1.5",
        "1.5.5",
        "1-2.5",
        "1e",
        "{1.5 : 2}",
        "{1.5}",
        "1.5 2.5",
    ]
    template = '{"entry": [{"resource": {"resourceType": "Patient", "a": %s}}]}'
    pages = {
        page_path("Patient", number=n): template % text
        for n, text in enumerate(malformed_numbers)
    }
    entries_df = flatten_entries(landed(spark, pages), ["Patient"], keep_digits=True)
    assert values(entries_df, "reason") == [("corrupt_page",)] * len(malformed_numbers)


def test_type_mismatch_nulls_only_the_affected_field(spark, lake):
    mistyped_payload = {
        "name": "pulse",
        "code": [{"coding": 1}],
        "period": [1],
        "id": "7",
        "status": "final",
    }
    load_pages(lake, make_landed_page(spark, "Observation", mistyped_payload))
    bronze_df = lake.bronze("Observation").read()
    assert values(bronze_df, "id", "status", "code_code") == [("7", "final", None)]


@pytest.mark.parametrize("period", ["always", [{"start": "2025"}], 7])
def test_schema_mismatch_in_other_resource_type_does_not_drop_page(spark, period):
    encounter = {"resourceType": "Encounter", "period": {"start": "2025-06-01"}}
    page = bundle(encounter, {"resourceType": "Account", "period": period}, encounter)
    formats_df = profile_time_formats(landed(spark, {page_path("Encounter"): page}))
    assert values(formats_df, "form", "value_count") == [("date", 2), ("missing", 2)]


@pytest.mark.parametrize(
    ("keep_zero", "zeros"), [(False, [None, None]), (True, ["0", "0.0"])]
)
def test_numeric_zero_becomes_null_unless_keep_zero_is_set(spark, keep_zero, zeros):
    quantities = [0, 0.0, "0", "", 5.0, 1e-05, 12345678.5, "1E3", "<0.5"]
    payloads = [{"valueQuantity": {"value": value}} for value in quantities]
    flattened_df = flatten(
        make_landed_page(spark, "Observation", *payloads), "Observation", keep_zero
    )
    actual = [text for _, text in values(flattened_df, "entry_index", "value_quantity")]
    assert actual == [*zeros, "0", None, "5.0", "1e-05", "12345678.5", "1E3", "<0.5"]


@pytest.mark.parametrize(
    ("mode", "ids"),
    [
        (WriteMode.OVERWRITE, "cd"),
        (WriteMode.REPLACE_DAYS, "acd"),
        (WriteMode.APPEND, "abcd"),
    ],
)
def test_write_mode_determines_which_existing_rows_are_retained(spark, lake, mode, ids):
    load_pages(lake, land_patient_pages(spark, {14: "a", 15: "b"}), ["Patient"])
    load_results = load_pages(
        lake, land_patient_pages(spark, {15: "c", 16: "d"}), ["Patient"], mode
    )
    assert load_results == {
        "Patient": LoadResult(2, ("2025-06-15", "2025-06-16"), quarantined=0)
    }
    assert get_bronze_patient_ids(lake) == ids


def test_reloading_a_day_does_not_rewrite_other_partitions(spark, lake):
    def get_partition_files(day):
        return {
            path for path in lake.bronze("Patient").read().inputFiles() if day in path
        }

    load_pages(lake, land_patient_pages(spark, {14: "a", 15: "b"}), ["Patient"])
    files_before = get_partition_files("2025-06-14")
    for _ in range(2):
        load_pages(
            lake,
            land_patient_pages(spark, {15: "c"}),
            ["Patient"],
            WriteMode.REPLACE_DAYS,
        )
    assert get_partition_files("2025-06-14") == files_before != set()
    assert get_bronze_patient_ids(lake) == "ac"


def test_loading_only_corrupt_pages_preserves_existing_rows(spark, lake):
    load_pages(lake, land_patient_pages(spark, {14: "a"}), ["Patient"])
    load_pages(lake, landed(spark, {page_path("Patient"): '{"entry'}), ["Patient"])
    assert get_bronze_patient_ids(lake) == "a"
    quarantine_df = lake.bronze("Patient").quarantine.read()
    assert values(quarantine_df, "reason", "rejected_text") == [
        ("corrupt_page", '{"entry')
    ]


def test_reloading_a_page_replaces_only_its_bronze_and_quarantine_rows(spark, lake):
    def load_site_page(site, content):
        page_df = landed(spark, {page_path("Patient").replace("site_1", site): content})
        load_pages(lake, page_df, ["Patient"], WriteMode.REPLACE_PAGES)
        return (
            get_bronze_patient_ids(lake),
            lake.bronze("Patient").quarantine.read().count(),
        )

    def make_page(id):
        return bundle({"resourceType": "Patient", "id": id}, {"resourceType": "Device"})

    assert load_site_page("site_1", make_page("a")) == ("a", 1)
    assert load_site_page("site_2", make_page("b")) == ("ab", 2)
    assert load_site_page("site_1", make_page("c")) == ("bc", 2)
    assert load_site_page("site_2", "{}") == ("c", 1)
