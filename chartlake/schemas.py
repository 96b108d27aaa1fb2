"""Schemas of the tables that the lakehouse reads and writes."""

# Maps column names to Spark SQL types, in table order.
Columns = dict[str, str]

RESOURCE_TYPES = ("Patient", "Encounter", "Observation", "Condition")

# Resource types that reference a patient through subject_reference.
CLINICAL_TYPES = ("Encounter", "Observation", "Condition")

# Columns flattened from each resource type's JSON.
FLAT_COLUMNS: dict[str, Columns] = {
    "Patient": {
        "name_family": "string",
        "name_given": "array<string>",
        "gender": "string",
        "birth_date": "string",
        "address_city": "string",
        "address_state": "string",
        "address_country": "string",
    },
    "Encounter": {
        "status": "string",
        "class_code": "string",
        "class_display": "string",
        "subject_reference": "string",
        "period_start": "timestamp",
        "period_end": "timestamp",
    },
    "Observation": {
        "status": "string",
        "code_code": "string",
        "code_display": "string",
        "subject_reference": "string",
        "effective_datetime": "timestamp",
        "value_quantity": "string",
        "value_unit": "string",
    },
    "Condition": {
        "clinical_status": "string",
        "code_code": "string",
        "code_display": "string",
        "subject_reference": "string",
        "onset_datetime": "timestamp",
    },
}

API_RESPONSES_SCHEMA: Columns = {
    "response_id": "bigint",
    "site_id": "bigint",
    "run_id": "bigint",
    "resource_type": "string",
    "page_offset": "int",
    "api_url": "string",
    "received_at": "timestamp",
    "http_status": "int",
    "body": "string",
}

LANDED_PAGES_SCHEMA: Columns = {
    "file_path": "string",
    "content": "string",
    "api_url": "string",
    "extraction_timestamp": "timestamp",
}

RUN_LOG_SCHEMA: Columns = {
    "log_id": "string",
    "job_name": "string",
    "resource": "string",
    "layer": "string",
    "logged_at": "timestamp",
    "status": "string",
    "record_count": "int",
}

# Common schema for listing bronze rows across all resource types.
ENTRY_LISTING_SCHEMA: Columns = {
    "file_path": "string",
    "entry_index": "int",
    "resource_type": "string",
    "id": "string",
    "subject_reference": "string",
    "ingestion_date": "string",
    "extraction_timestamp": "timestamp",
}


def load_columns(resource: str) -> Columns:
    """Return the load schema of a resource: flattened columns, raw JSON and ingestion metadata."""
    return {
        "id": "string",
        "resource_type": "string",
        **FLAT_COLUMNS[resource],
        "raw_json": "string",
        "extraction_timestamp": "timestamp",
        "api_url": "string",
        "ingestion_date": "string",
    }


def bronze_columns(resource: str) -> Columns:
    """Return the bronze schema: entry location, load columns and Observation's ``value_number``."""
    columns = {"file_path": "string", "entry_index": "int"}
    for name, dtype in load_columns(resource).items():
        if name == "raw_json" and resource == "Observation":
            columns["value_number"] = "double"
        columns[name] = dtype
    return columns


def history_columns(resource: str) -> Columns:
    """Return the SCD2 history schema. ``valid_from`` is inclusive and ``valid_to`` is exclusive."""
    validity = {"is_current": "boolean", "valid_from": "date", "valid_to": "date"}
    return load_columns(resource) | validity


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
