"""Flatten resource JSON into bronze table columns.

If a resource has multiple names, addresses or codings, the first is used. Missing or null
fields become null, and string values are preserved as is.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions.quantities import (
    finite_number,
    is_json_number,
    to_python_notation,
)
from chartlake.functions.times import clinical_time
from chartlake.operators.frames import with_column_no_pushdown
from chartlake.raw.pages import explode_page_entries
from chartlake.schemas import FLAT_COLUMNS, Columns, bronze_columns

_CODEABLE_CONCEPT_TYPE = "struct<coding: array<struct<code: string, display: string>>>"

# Types of the top-level JSON source fields, pruned to the nested fields in use.
_FIELD_TYPES = {
    "id": "string",
    "name": "array<struct<family: string, given: array<string>>>",
    "gender": "string",
    "birthDate": "string",
    "address": "array<struct<city: string, state: string, country: string>>",
    "status": "string",
    "class": "struct<code: string, display: string>",
    "subject": "struct<reference: string>",
    "period": "struct<start: string, end: string>",
    "code": _CODEABLE_CONCEPT_TYPE,
    "effectiveDateTime": "string",
    "valueQuantity": "struct<value: string, unit: string>",
    "clinicalStatus": _CODEABLE_CONCEPT_TYPE,
    "onsetDateTime": "string",
}

# JSON path of each flat column, as field names and array indices.
_COLUMN_PATHS = {
    "name_family": ("name", 0, "family"),
    "name_given": ("name", 0, "given"),
    "gender": ("gender",),
    "birth_date": ("birthDate",),
    "address_city": ("address", 0, "city"),
    "address_state": ("address", 0, "state"),
    "address_country": ("address", 0, "country"),
    "status": ("status",),
    "class_code": ("class", "code"),
    "class_display": ("class", "display"),
    "subject_reference": ("subject", "reference"),
    "period_start": ("period", "start"),
    "period_end": ("period", "end"),
    "code_code": ("code", "coding", 0, "code"),
    "code_display": ("code", "coding", 0, "display"),
    "effective_datetime": ("effectiveDateTime",),
    "value_quantity": ("valueQuantity", "value"),
    "value_unit": ("valueQuantity", "unit"),
    "clinical_status": ("clinicalStatus", "coding", 0, "code"),
    "onset_datetime": ("onsetDateTime",),
}


def flatten_entries(
    landed: DataFrame,
    resources: Sequence[str],
    keep_zero: bool = False,
    keep_digits: bool = False,
) -> DataFrame:
    """Explode pages into entries and flatten all the given resource types in a single pass.

    Unless ``keep_zero`` is set, a numeric zero quantity becomes null to match existing histories.
    Observations also get ``value_number``, the quantity parsed as a finite number.
    """
    column_types = {
        name: dtype
        for resource in resources
        for name, dtype in FLAT_COLUMNS[resource].items()
    }
    entries = explode_page_entries(
        landed, _build_json_schema(column_types), resources, keep_digits
    )
    return _with_flat_columns(entries, column_types, keep_zero)


def flatten(landed: DataFrame, resource: str, keep_zero: bool = False) -> DataFrame:
    """Flatten a batch or stream of landed pages into bronze rows for one resource type."""
    entries = flatten_entries(landed, [resource], keep_zero)
    return entries.filter("is_record").select(*bronze_columns(resource))


def reflatten(df: DataFrame, resource: str, keep_zero: bool = False) -> DataFrame:
    """Recompute the id and flat columns of stored rows from their ``raw_json``."""
    column_types = FLAT_COLUMNS[resource]
    parsed = with_column_no_pushdown(
        df,
        "doc",
        F.from_json("raw_json", f"struct<{_build_json_schema(column_types)}>"),
    )
    with_id = parsed.withColumn("id", F.col("doc.id"))
    return _with_flat_columns(with_id, column_types, keep_zero).select(*df.columns)


def _build_json_schema(column_types: Columns) -> str:
    fields = dict.fromkeys(["id", *(_COLUMN_PATHS[name][0] for name in column_types)])
    return ", ".join(f"{field}: {_FIELD_TYPES[field]}" for field in fields)


def _with_flat_columns(
    entries: DataFrame, column_types: Columns, keep_zero: bool
) -> DataFrame:
    exprs = {name: _extract_path(_COLUMN_PATHS[name]) for name in column_types}

    # Parse all timestamps in one transform. Inlining each generates a method too large for the JIT.
    if timestamp_columns := [
        name for name, dtype in column_types.items() if dtype == "timestamp"
    ]:
        raw_timestamps = F.array(*(exprs[name] for name in timestamp_columns))
        entries = entries.withColumn(
            "times", F.transform(raw_timestamps, clinical_time)
        )
        exprs |= {
            name: F.get("times", index) for index, name in enumerate(timestamp_columns)
        }
    if "name_given" in exprs:
        exprs["name_given"] = F.coalesce(exprs["name_given"], F.array())
    if "value_quantity" in exprs:
        quantity = _normalize_quantity(exprs.pop("value_quantity"), keep_zero)
        entries = entries.withColumn("value_quantity", quantity)
        exprs["value_number"] = finite_number(F.col("value_quantity"))
    return entries.withColumns(exprs).drop("doc", "times")


def _extract_path(path: Sequence[str | int]) -> Column:
    value = F.col("doc")
    for segment in path:
        value = F.get(value, segment) if isinstance(segment, int) else value[segment]
    return value


def _normalize_quantity(text: Column, keep_zero: bool) -> Column:
    """Normalize a quantity string. Only zeros and exponents need the costly JSON type lookup."""
    variant = F.try_variant_get(
        F.try_parse_json("raw_json"), "$.valueQuantity.value", "variant"
    )
    is_zero = text.isin("0", "0.0", "-0.0")
    normalized = F.when(is_zero, text if keep_zero else None).otherwise(
        to_python_notation(text)
    )
    needs_normalization = (is_zero | text.contains("E")) & is_json_number(variant)
    # Spark returns numbers that overflow a double as quoted strings.
    unquoted = F.when(text.isin('"Infinity"', '"-Infinity"'), F.btrim(text, F.lit('"')))
    return F.when(needs_normalization, normalized).when(
        text != "", unquoted.otherwise(text)
    )
