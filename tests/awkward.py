"""Generate small extracts covering the edge cases that the schemas allow.

All people, values and malformed texts are synthetic. Values are sampled from small pools, so
ties, duplicates, overlaps and cycles are common. The data is also skewed: one id and one subject
each account for a third of the rows.
"""

import json
from datetime import UTC, date, datetime, timedelta
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from chartlake.schemas import FLAT_COLUMNS, RESOURCE_TYPES
from chartlake.sources.extracts import EXTRACT_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "array<string>": pa.list_(pa.string()),
    "timestamp": pa.timestamp("us", "UTC"),
    "date": pa.date32(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
}

# "～" sorts before the emoji in UTF-8 but after it in UTF-16.
IDS = [*(f"r{i}" for i in range(70)), "R1", "", "a/b", 'q"}', "é", "～", "😀", None]
NAMES = ["Ash", "ash", " Ash", "A||B", "A", "B", "Zoë", "Zoë", "O'N\t😀", "", None]
BIRTH_DATES = [
    "1950",
    "1974-12",
    "1975-01-01",
    "1980-02-30",
    "2091-04-05",
    "1960-1-5",
    "?",
    None,
]
CODES = [*(f"C{i}" for i in range(9)), "c1", "～", "😀", "", None]
QUANTITIES = [
    "5",
    "5.0",
    " 7.5 ",
    "-2",
    "1e-05",
    ".5",
    "1e999",
    "NaN",
    "1d",
    "<0.5",
    "12,5",
    None,
]
JSON_QUANTITIES = [
    0,
    0.0,
    5,
    5.5,
    -2,
    1e-05,
    0.00025,
    12345678.5,
    1e22,
    "",
    "0",
    *QUANTITIES,
]
TIME_TEXTS = [
    "2025-03-09T06:30:00Z",
    "2025-03-09T02:30:00",
    "2025-03-09T02:30",
    "2025-03-12T08:30+02:00",
    "2025-03-10T23:59:59.1234567-05:00",
    "2025-03-01T10:00:00.120Z",
    "1969-12-31T23:59:59.5Z",
    "2025-03-05",
    "2025-3-5",
    "2025-03",
    "2025",
    "2025-02-30",
    "2025-03-05T25:61:00Z",
    "2025-03-05 10:15:00",
    "TBD",
    "",
    None,
]
BROKEN_PAGES = [
    "",
    " ",
    "null",
    "[]",
    '[{"entry": []}]',
    "{} x",
    "{}{}",
    "{'entry': []}",
    "<html>",
]
EMPTY_PAGES = ["{}", ' {"entry": null}\n', '{"entry": []}']

_BASE_TIMESTAMP = datetime(2024, 3, 9, 23, 30, tzinfo=UTC)
_HOUR_OFFSETS = (0, 1, 25, 50, 720, 721, 745, 2000, 7400, 7500)
TIMESTAMPS = [
    *(_BASE_TIMESTAMP + timedelta(hours=hours) for hours in _HOUR_OFFSETS),
    _BASE_TIMESTAMP + timedelta(microseconds=120_000),
    datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC),
    None,
]

FLAT_CHOICES = {
    "name_family": NAMES,
    "name_given": [["Bo"], ["Bo", "Cy"], ["Cy", "Bo"], [None], [], None],
    "gender": ["female", "male", None],
    "birth_date": BIRTH_DATES,
    "address_city": ["Elm", None],
    "address_state": ["Elm", None],
    "address_country": ["Far", "Near", None],
    "status": ["finished", "finished", "finished", "in-progress", "Finished", None],
    "class_code": ["IMP", "IMP", "IMP", "AMB", "imp", None],
    "class_display": ["stay", "Stay ", None],
    "period_start": TIMESTAMPS,
    "period_end": TIMESTAMPS,
    "code_code": CODES,
    "code_display": ["level", "Level ", None],
    "effective_datetime": TIMESTAMPS,
    "value_quantity": QUANTITIES,
    "value_unit": ["mg", None],
    "clinical_status": ["active", "active", "resolved", None],
    "onset_datetime": TIMESTAMPS,
}


def generate_tables(seed):
    """Generate the rows of every extract table as dicts."""
    rng = Random(seed)
    rows_by_table = {
        "api_responses": _random_responses(rng),
        "landed_pages": _random_landed_pages(rng),
        "run_log": _random_run_log(rng),
    }
    for resource_type in RESOURCE_TYPES:
        baseline_by_id = {}
        rows_by_table[f"{resource_type.lower()}_history"] = _history(
            rng, resource_type, baseline_by_id
        )
        rows_by_table[f"{resource_type.lower()}_loads"] = _random_bronze_rows(
            rng, resource_type, baseline_by_id, 150
        )
    return rows_by_table


def write_extracts(output_dir, rows_by_table, num_files=4):
    """Write each table as a directory of Parquet files; an empty table gets one empty file."""
    for name, columns in EXTRACT_SCHEMAS.items():
        schema = pa.schema(
            {column: ARROW_TYPES[data_type] for column, data_type in columns.items()}
        )
        rows = rows_by_table.get(name, [])
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(num_files if rows else 1):
            part_table = pa.Table.from_pylist(rows[part::num_files], schema)
            pq.write_table(
                part_table, output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return str(output_dir)


def _random_id(rng):
    return "r0" if rng.random() < 1 / 3 else rng.choice(IDS)


def _random_reference(rng, resource_type):
    if rng.random() < 0.8:
        return f"{resource_type}/{_random_id(rng)}"
    edge_cases = [
        "{}/r1/_history/1",
        "https://clinic.example/{}/r1",
        "Group/r1",
        "urn:uuid:1",
        "",
    ]
    return rng.choice(
        [None, *(template.format(resource_type) for template in edge_cases)]
    )


def _random_bronze_rows(rng, resource_type, baseline_by_id, count):
    """Generate rows close to each id's baseline values, so merges see every type of change."""

    def sample_value(column):
        is_subject = column == "subject_reference"
        return (
            _random_reference(rng, "Patient")
            if is_subject
            else rng.choice(FLAT_CHOICES[column])
        )

    rows = []
    columns = list(FLAT_COLUMNS[resource_type])
    for _ in range(count):
        resource_id = _random_id(rng)
        flat_values = dict(
            baseline_by_id.setdefault(
                resource_id, {column: sample_value(column) for column in columns}
            )
        )
        changed_columns = rng.sample(columns, rng.choice([0, 1, 3]))
        flat_values |= {column: sample_value(column) for column in changed_columns}
        links = [
            _random_reference(rng, "Patient") for _ in range(rng.choice([0, 0, 1, 2]))
        ]
        document = {
            "id": resource_id,
            "meta": {
                "versionId": rng.choice(["1", "2", None]),
                "lastUpdated": rng.choice(TIME_TEXTS),
            },
            "link": [{"other": {"reference": reference}} for reference in links],
            "partOf": rng.choice(
                [None, {"reference": _random_reference(rng, "Encounter")}]
            ),
            "encounter": {"reference": _random_reference(rng, "Encounter")},
            rng.choice(["note", "Note", "a.b", "é"]): rng.choice(
                [None, "null", [], ""]
            ),
            "flat": flat_values,
        }
        lineage = {
            "id": resource_id,
            "resource_type": resource_type,
            "raw_json": json.dumps(document, default=str, indent=rng.choice([None, 1])),
            "extraction_timestamp": rng.choice(TIMESTAMPS[:2]),
            "api_url": "https://clinic.example/r4",
            "ingestion_date": f"2024-04-{rng.choice([8, 9, 10, 12]):02d}",
        }
        rows.append(flat_values | lineage)
    return rows + rng.sample(rows, count // 10)


def _history(rng, resource_type, baseline_by_id):
    dates = [date(2024, 3, 9), date(2024, 3, 10), date(2024, 4, 9), date(2024, 12, 31)]
    rows = []
    for row in _random_bronze_rows(rng, resource_type, baseline_by_id, 240):
        start, end = sorted(rng.choices([*dates, date(2025, 1, 15)], k=2))
        end = rng.choice([end, None])
        rows.append(
            row | {"is_current": end is None, "valid_from": start, "valid_to": end}
        )
    return rows + rng.sample(rows, 20)


def _random_resource(rng, resource_type):
    def random_array(factory):
        return rng.choice(
            [None, [], [None, factory()], [factory()], [factory(), factory()]]
        )

    def random_coding():
        return {"code": rng.choice(CODES[:3]), "display": rng.choice(["level", None])}

    def random_name():
        return {
            "family": rng.choice(NAMES),
            "given": rng.choice(FLAT_CHOICES["name_given"]),
        }

    fields = {
        "id": _random_id(rng),
        "name": random_array(random_name),
        "gender": rng.choice(FLAT_CHOICES["gender"]),
        "birthDate": rng.choice(BIRTH_DATES),
        "address": random_array(
            lambda: {rng.choice(["city", "state", "country"]): "Elm"}
        ),
        "status": rng.choice(FLAT_CHOICES["status"]),
        "class": rng.choice([None, random_coding()]),
        "subject": {"reference": _random_reference(rng, "Patient")},
        "period": {"start": rng.choice(TIME_TEXTS), "end": rng.choice(TIME_TEXTS)},
        "code": {"coding": random_array(random_coding)},
        "effectiveDateTime": rng.choice(TIME_TEXTS),
        "valueQuantity": {"value": rng.choice(JSON_QUANTITIES), "unit": "mg"},
        "clinicalStatus": {"coding": random_array(random_coding)},
        "onsetDateTime": rng.choice(TIME_TEXTS),
    }
    sampled_fields = {
        field: value for field, value in fields.items() if rng.random() < 0.9
    }
    return {"resourceType": resource_type} | sampled_fields


def _random_page(rng, resource_type):
    if rng.random() < 0.15:
        return rng.choice(BROKEN_PAGES + EMPTY_PAGES)
    entries = [
        {"resource": _random_resource(rng, resource_type)}
        for _ in range(rng.randint(1, 8))
    ]
    other_resource = _random_resource(
        rng, rng.choice([*RESOURCE_TYPES, resource_type.lower(), None])
    )
    edge_cases = [
        None,
        {},
        {"resource": None},
        {"resource": {}},
        {"resource": other_resource},
        entries[0],
    ]
    entries += rng.sample(edge_cases, rng.choice([0, 0, 1, 3]))
    rng.shuffle(entries)
    text = json.dumps({"entry": entries}, indent=2, ensure_ascii=rng.random() < 0.5)
    return text[:-9] if rng.random() < 0.05 else text


def _random_landed_pages(rng):
    file_names = [
        "page_1.json",
        "page_007.json",
        "page_1234567890.json",
        "_a b%20.json",
        "page_2.txt",
    ]
    folders = ["2025-06-14", "2025-06-15", "2024-04-09", "later", "2025-06-14/deeper"]
    return [
        {
            "file_path": f"{site}/raw/{resource_type.lower()}/{folder}/{file_name}",
            "content": _random_page(rng, resource_type),
            "api_url": rng.choice(["https://clinic.example/r4", None]),
            "extraction_timestamp": rng.choice([*TIMESTAMPS[:2], None]),
        }
        for site in ("site_1", "site_é", "..", "too/deep")
        for resource_type in RESOURCE_TYPES
        for folder in folders
        for file_name in file_names
        if rng.random() < 0.7
    ]


def _random_responses(rng):
    rows = []
    for site_id, run_id in [(1, 1), (1, 2), (1, 3), (2, 1), (2, 4), (3, 5)]:
        for resource_type in rng.sample(RESOURCE_TYPES, 3):
            offsets = [*rng.choices(range(-50, 300, 25), k=2), *range(0, 300, 50), 50]
            for offset in (offset for offset in offsets if rng.random() < 0.95):
                response = {
                    "response_id": len(rows),
                    "site_id": site_id,
                    "run_id": run_id,
                    "resource_type": resource_type,
                    "page_offset": offset,
                    "api_url": f"https://clinic.example/r4?n={len(rows)}",
                    "received_at": _BASE_TIMESTAMP
                    + timedelta(seconds=rng.randint(0, 700 * run_id)),
                    "http_status": rng.choices([200, 429, None], [20, 1, 1])[0],
                    "body": (
                        _random_page(rng, resource_type)
                        if rng.random() < 0.97
                        else None
                    ),
                }
                rows.append(response)
    return rows


def _random_run_log(rng):
    return [
        {
            "log_id": rng.choice(["raw_a", "raw_b"]),
            "job_name": "raw_ingestion",
            "resource": rng.choice(["Patient", "Encounter", "Device"]),
            "layer": "raw",
            "logged_at": rng.choice(TIMESTAMPS[:7]),
            "status": "SUCCESS",
            "record_count": rng.choice([0, 0, 2**31 - 1]),
        }
        for _ in range(40)
    ]
