"""Identify and parse page files without shuffling their content.

A page is a JSON bundle, ``{"entry": [{"resource": {...}}, ...]}``, stored at
``<site>/raw/<resource type in lower case>/<yyyy-MM-dd>/<name>.json``. The functions accept
batch or streaming DataFrames that match ``schemas.LANDED_PAGES_SCHEMA``.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions.decimals import encode_decimals, decode_decimals
from chartlake.operators.frames import with_column_no_pushdown
from chartlake.schemas import RESOURCE_TYPES

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

_MINIMAL_ENTRY_FIELDS = "fullUrl: string"

# Sentinel field name, randomized so that page content cannot spoof it.
_END_MARKER = f"end_{uuid.uuid4().hex}"

_LINEAGE_COLUMNS = (
    "file_path",
    "resource_type",
    "ingestion_date",
    "api_url",
    "extraction_timestamp",
)


def with_parsed_entries(
    df: DataFrame, text: str | Column, entry_fields: str = _MINIMAL_ENTRY_FIELDS
) -> DataFrame:
    """Parse a page's text and add ``is_readable``, ``entry_count`` and ``entries``.

    A page is readable if its entire text is one well-formed JSON object; otherwise the count is
    null. The parser extracts only ``entry_fields`` from each entry and skips all other fields.
    """
    parsed = with_column_no_pushdown(df, "_parsed", _parse_page(text, entry_fields))

    # Nested schema mismatches are reported like syntax errors; a minimal schema distinguishes them.
    is_well_formed = (
        F.isnull("_parsed.broken")
        | _parse_page(text, _MINIMAL_ENTRY_FIELDS)["broken"].isNull()
    )
    is_fully_parsed = (
        F.get("_parsed.pages", 1)[_END_MARKER].eqNullSafe(True) & is_well_formed
    )
    page = F.when(is_fully_parsed, F.get("_parsed.pages", 0))
    is_readable = page.isNotNull()
    entries = page["entry"]
    return parsed.select(
        *df.columns,
        is_readable.alias("is_readable"),
        F.when(is_readable, F.zeroifnull(F.array_size(entries))).alias("entry_count"),
        entries.alias("entries"),
    )


def select_page_files(
    landed_pages: DataFrame, resources: Sequence[str] = RESOURCE_TYPES
) -> DataFrame:
    """Filter to valid page paths and extract ``resource_type`` and ``ingestion_date`` from them."""
    resource_pattern = "|".join(resource.lower() for resource in resources)
    pattern = rf"^[^/]+/raw/({resource_pattern})/(\d{{4}}-\d\d-\d\d)/[^/]+\.json\z"
    return landed_pages.filter(F.col("file_path").rlike(pattern)).select(
        "file_path",
        F.initcap(F.regexp_extract("file_path", pattern, 1)).alias("resource_type"),
        F.regexp_extract("file_path", pattern, 2).alias("ingestion_date"),
        "api_url",
        "extraction_timestamp",
        "content",
    )


def build_page_manifest(landed_pages: DataFrame) -> DataFrame:
    """Return one row per page file with its partition, lineage and entry count."""
    page_number = F.regexp_extract("file_path", r"/page_(\d{1,9})\.json\z", 1)
    return with_parsed_entries(select_page_files(landed_pages), "content").select(
        "file_path",
        "resource_type",
        F.col("ingestion_date").alias("partition_date"),
        page_number.try_cast("int").alias("page_number"),
        "api_url",
        "extraction_timestamp",
        "is_readable",
        "entry_count",
    )


def parse_page_records(
    landed_pages: DataFrame, fields: str, resources: Sequence[str] = RESOURCE_TYPES
) -> DataFrame:
    """Return one row per page, with the requested ``fields`` of its resources in ``records``.

    Only resources matching the folder's resource type are included. Each page is parsed once,
    which is sufficient for jobs that do not need ``raw_json``.
    """
    entry_fields = f"resource: struct<resourceType: string, {fields}>"
    pages = with_parsed_entries(
        select_page_files(landed_pages, resources), "content", entry_fields
    )
    records = F.filter(
        "entries.resource", lambda doc: doc.resourceType == F.col("resource_type")
    )
    return pages.select(
        *_LINEAGE_COLUMNS, "is_readable", "entry_count", records.alias("records")
    )


def explode_page_entries(
    landed_pages: DataFrame,
    fields: str = "id: string",
    resources: Sequence[str] = RESOURCE_TYPES,
    preserve_decimals: bool = False,
) -> DataFrame:
    """Return one row per entry or corrupt page, with the resource's ``raw_json`` and parsed ``doc``.

    ``fields`` lists the fields to parse and must include the id. ``is_record`` flags resources that
    match the folder's resource type. Invalid rows have a rejection ``reason`` and the offending
    text in ``rejected_text``. Decimals in ``raw_json`` are serialized as doubles unless
    ``preserve_decimals`` is set, which keeps them verbatim at the cost of an extra pass.
    """
    content = encode_decimals(F.col("content")) if preserve_decimals else "content"
    pages = with_parsed_entries(
        select_page_files(landed_pages, resources), content, "resource: string"
    )
    entries = pages.withColumn("leftovers", _rejected_texts()).select(
        *_LINEAGE_COLUMNS,
        "is_readable",
        "leftovers",
        F.posexplode_outer("entries.resource").alias("entry_index", "raw_json"),
    )
    if preserve_decimals:
        entries = entries.withColumn("raw_json", decode_decimals(F.col("raw_json")))
    parsed = with_column_no_pushdown(
        entries.filter("entry_index IS NOT NULL OR NOT is_readable"),
        "doc",
        F.from_json("raw_json", f"struct<resourceType: string, {fields}>"),
    )
    is_record = F.col("doc.resourceType").eqNullSafe(F.col("resource_type"))
    reason = (
        F.when(~F.col("is_readable"), "corrupt_page")
        .when(F.isnull("raw_json"), "no_resource")
        .when(~is_record, "wrong_type")
        .when(F.isnull("doc.id"), "missing_id")
    )
    text = F.coalesce("raw_json", F.get("leftovers", F.zeroifnull("entry_index")))
    return parsed.select(
        *_LINEAGE_COLUMNS,
        "entry_index",
        "doc.id",
        "raw_json",
        "doc",
        is_record.alias("is_record"),
        reason.alias("reason"),
        F.when(reason.isNotNull(), text).alias("rejected_text"),
    )


def landing_totals(landed_pages: DataFrame) -> DataFrame:
    """Count files, entries and resources per resource type and day, across all sites."""
    return (
        parse_page_records(landed_pages, "id: string")
        .groupBy("resource_type", "ingestion_date")
        .agg(
            F.count("*").alias("file_count"),
            F.count_if(~F.col("is_readable")).alias("unreadable_files"),
            F.zeroifnull(F.sum("entry_count")).alias("entry_count"),
            F.zeroifnull(F.sum(F.array_size("records"))).alias("resource_count"),
        )
    )


def _parse_page(text: str | Column, entry_fields: str) -> Column:
    """Parse a page as the first of two ``pages`` elements, setting ``broken`` on any parse error.

    Spark's parser ignores trailing content after the first JSON value. The second element is a
    sentinel that is reached only if the page is complete and has no trailing content.
    """
    wrapped_json = F.concat(
        F.lit('{"pages":['), text, F.lit(f',{{"{_END_MARKER}":true}}]}}')
    )
    page_type = f"struct<entry: array<struct<{entry_fields}>>, {_END_MARKER}: boolean>"
    return F.from_json(
        wrapped_json, f"pages array<{page_type}>, broken string", _STRICT_JSON_OPTIONS
    )


def _rejected_texts() -> Column:
    """Return the full text of a corrupt page, or the text of each entry that has no resource."""
    entry_texts = F.from_json("content", "entry array<string>")["entry"]
    rejected = F.zip_with(
        "entries.resource", entry_texts, lambda doc, text: F.when(doc.isNull(), text)
    )
    return F.when(~F.col("is_readable"), F.array("content")).when(
        F.exists("entries.resource", F.isnull), rejected
    )
