"""Tests for fetching, landing, validating and exporting pages. All pages are synthetic."""

import json

from chartlake import Lakehouse, load_config
from chartlake.bronze.flatten import flatten
from chartlake.raw import export
from chartlake.raw.fetches import validate_pages, summarise_fetches
from chartlake.raw.ingestion import land_responses, join_page_content
from chartlake.raw.pages import build_page_manifest
from chartlake.raw.quarantine import validate_and_quarantine
from chartlake.schemas import API_RESPONSES_SCHEMA, FLAT_COLUMNS, RESOURCE_TYPES
from chartlake.sources.extracts import Extracts
from chartlake.sources.page_files import read_page_files, write_page_files
from chartlake.sources.scratch import materialize
from chartlake.sources.tables import Batch, Table
from chartlake.versions import current_records
from tests.support import (
    bundle,
    history,
    june,
    landed,
    page_path,
    count_rows_read,
    table,
    utc,
    values,
    make_version_row,
)

PATIENT = {"resourceType": "Patient", "id": "1"}
PAGE = bundle(PATIENT)


def responses(spark, *overrides):
    defaults = {
        "site_id": 1,
        "run_id": 1,
        "resource_type": "Patient",
        "page_offset": 0,
        "api_url": "https://clinic.example/r4",
        "received_at": utc("2025-06-22T10:00"),
        "http_status": 200,
        "body": PAGE,
    }
    rows = [
        defaults | {"response_id": index} | override
        for index, override in enumerate(overrides)
    ]
    return table(spark, API_RESPONSES_SCHEMA, rows)


def test_fetch_stops_at_first_invalid_page(spark):
    second_pages = {
        1: [],
        2: [{"http_status": None}],
        3: [{}, {"http_status": 429}],
        4: [{"body": PAGE[:-3]}],
        5: [{"body": "{}"}],
        6: [{"http_status": 503}, {}],
    }
    overrides = [
        {"site_id": site, "page_offset": offset} | override
        for site, attempts in second_pages.items()
        for offset in range(0, 350, 50)
        for override in (attempts if offset == 50 else [{}])
    ]
    paging = load_config().paging
    result = summarise_fetches(
        validate_pages(responses(spark, *overrides), paging), paging
    )
    assert values(result, "site_id", "pages_fetched", "stop_reason") == [
        (1, 1, "absent"),
        (2, 1, "timeout"),
        (3, 1, "http_error"),
        (4, 1, "bad_json"),
        (5, 1, "no_entries"),
        (6, 5, "max_pages"),
    ]


def test_landing_same_batch_is_idempotent(spark, lake):
    for _ in range(2):
        land_responses(lake, responses(spark, {}), Batch("first run"))
    assert values(lake.raw_pages.read(), "file_path", "content") == [
        ("site_1/raw/patient/2025-06-22/page_1.json", PAGE)
    ]
    logged_counts = dict(values(lake.run_log.read(), "resource", "record_count"))
    assert lake.run_log.read().count() == 4
    assert logged_counts == {
        "Patient": 1,
        "Encounter": 0,
        "Observation": 0,
        "Condition": 0,
    }


def test_later_run_overwrites_only_refetched_pages(spark, lake):
    land_responses(lake, responses(spark, {}, {"page_offset": 50}))
    land_responses(lake, responses(spark, {"run_id": 2}))
    assert values(lake.raw_pages.read(), "page_number", "run_id") == [(1, 2), (2, 1)]


def test_landing_uses_configured_resources_and_pagination(spark, tmp_path):
    paging = {"page_size": 10, "max_pages": 2}
    config = load_config(
        root=str(tmp_path), schema=None, resources=["Patient"], paging=paging
    )
    overrides = [{"page_offset": offset} for offset in (0, 10, 20)] + [
        {"resource_type": "Condition"}
    ]
    stored_df = land_responses(Lakehouse(spark, config), responses(spark, *overrides))
    assert values(stored_df, "resource_type", "page_number") == [
        ("Patient", 1),
        ("Patient", 2),
    ]


def test_file_groups_are_balanced_by_size_regardless_of_file_name(
    spark, tmp_path, as_if_large
):
    path = str(tmp_path / "responses")
    responses(spark, *[{}] * 400).coalesce(1).write.option(
        "maxRecordsPerFile", 50
    ).parquet(path)
    stored_df = spark.read.parquet(path)
    chunks = join_page_content(stored_df.select("run_id", "response_id"), stored_df)
    ids_per_chunk = [[id for (id,) in values(chunk, "response_id")] for chunk in chunks]
    assert list(map(len, ids_per_chunk)) == [100] * 4
    assert sorted(id for chunk_ids in ids_per_chunk for id in chunk_ids) == list(
        range(400)
    )


def test_page_must_be_single_well_formed_json_object(spark):
    malformed = [
        "",
        "[]",
        "null",
        "7",
        PAGE[:-1],
        PAGE + "x",
        PAGE + PAGE,
        f"{PAGE},{PAGE}",
    ]
    malformed += [
        "{'entry': []}",
        '{"total": NaN}',
        '{"entry": [],}',
        "{}]}",
        '{}], "more": [1',
    ]
    malformed += ['{"entry": [{}]},{"_after_page":true}']
    bodies = [*malformed, f" {PAGE}\n", "{}"]
    pages = landed(
        spark, {page_path("Patient", number=n): body for n, body in enumerate(bodies)}
    )
    counts = [
        count
        for _, count in values(build_page_manifest(pages), "page_number", "entry_count")
    ]
    assert counts == [None] * len(malformed) + [1, 0]


def test_rejects_are_quarantined_with_text_and_reason(spark, lake):
    missing_id = {"resourceType": "Patient"}
    wrong_type = {"resourceType": "Device", "id": "2"}
    entries = [{"resource": doc} for doc in (PATIENT, missing_id, wrong_type)] + [
        {"fullUrl": "gone"}
    ]
    contents = {
        page_path("Patient", number=1): json.dumps({"entry": entries}),
        page_path("Patient", number=2): '{"entry": [',
    }
    valid_table = Table(lake.root / "passed")
    quarantine_table = Table(lake.root / "quarantine")
    counts = validate_and_quarantine(
        landed(spark, contents), valid_table, quarantine_table
    )
    assert counts == {
        "corrupt_page": 1,
        "no_resource": 1,
        "wrong_type": 1,
        "missing_id": 1,
    }
    assert values(valid_table.read(), "id", "entry_index") == [("1", 0)]
    assert dict(values(quarantine_table.read(), "reason", "rejected_text")) == {
        "corrupt_page": '{"entry": [',
        "no_resource": '{"fullUrl":"gone"}',
        "wrong_type": '{"resourceType":"Device","id":"2"}',
        "missing_id": '{"resourceType":"Patient"}',
    }


def test_page_files_round_trip_without_path_traversal(spark, tmp_path):
    pages = {
        page_path("Patient"): bundle(PATIENT | {"note": "é😀" * 3_000_000}),
        "site 2/raw/patient/2025-06-14/_empty.json": "",
    }
    invalid_files = {
        "../outside.json": "{}",
        f"{tmp_path}/absolute.json": "{}",
        "site_1/notes.txt": "-",
    }
    root = tmp_path / "tree"
    assert write_page_files(landed(spark, pages | invalid_files), str(root)) == 3
    assert [path.name for path in tmp_path.iterdir()] == ["tree"]
    reloaded_df = read_page_files(spark, str(root))
    assert dict(values(reloaded_df, "file_path", "content")) == pages
    assert values(build_page_manifest(reloaded_df), "entry_count") == [(1,), (None,)]


def test_exported_pages_round_trip_to_same_records(spark, lake, sample_dir):
    histories = Extracts(spark, sample_dir).histories()
    export_table = export.get_export_table(lake.root / "export")
    export_table.overwrite(
        export.build_bundle_pages({"Patient": histories["Patient"]}, 7)
    )
    export_table.overwrite(export.build_bundle_pages(histories, 50))
    pages = export.to_landed_pages(export_table.read(), june(30))
    for resource in RESOURCE_TYPES:
        current_df = current_records(histories[resource], *FLAT_COLUMNS[resource])
        assert values(flatten(pages, resource), *current_df.columns) == values(
            current_df
        )


def test_export_reads_sorted_ids_once(spark, lake):
    """Expect three scans: two of the history (IDs and JSON) and one of the sorted IDs."""
    stored_df = materialize(
        history(spark, *(make_version_row("Patient", f"p{n}") for n in range(100)))
    )
    export_table = export.get_export_table(lake.root / "export")
    rows_read = count_rows_read(
        spark,
        lambda: export_table.overwrite(
            export.build_bundle_pages({"Patient": stored_df}, 7)
        ),
    )
    assert rows_read == 3 * 100


def test_exported_pages_span_partitions_and_contain_each_current_id_once(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ids = sorted(["", "Z", "é", *(f"p{n}" for n in range(20))], key=str.encode)
    latest_rows = [
        make_version_row("Patient", id, june(2), gender="other") for id in ids
    ]
    older_rows = [
        make_version_row("Patient", id, june(1)) for id in ("p1", "p2", None, None)
    ]
    histories = {
        "Patient": history(session, *latest_rows, *latest_rows[:5], *older_rows),
        "Encounter": history(session, make_version_row("Encounter", "p1")),
        "Condition": history(
            session, make_version_row("Condition", "closed", valid_to=june(1))
        ),
    }
    pages = [
        (resource, json.loads(body))
        for resource, body in values(export.build_bundle_pages(histories, 5))
    ]
    actual = [
        (resource, page["id"], [entry["resource"] for entry in page["entry"]])
        for resource, page in pages
    ]
    patients = [{"id": id, "gender": "other"} for id in ids]
    assert actual == [
        ("Encounter", "page-1", [{"id": "p1"}]),
        *(("Patient", f"page-{n + 1}", patients[5 * n : 5 * n + 5]) for n in range(5)),
    ]
    assert export.build_bundle_pages(
        {"Condition": materialize(histories["Condition"])}, 5
    ).isEmpty()
