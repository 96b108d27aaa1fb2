"""Profile incoming data to detect invalid timestamps and schema drift early."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.functions.times import is_partial_date, parse_date, parse_date_time
from chartlake.operators.frames import union_labelled
from chartlake.raw.pages import parse_page_records

_TIME_FIELDS = {
    "period.start": "Encounter",
    "period.end": "Encounter",
    "effectiveDateTime": "Observation",
    "onsetDateTime": "Condition",
}

_TIME_FIELDS_SCHEMA = "period: struct<start: string, end: string>, effectiveDateTime: string, onsetDateTime: string"


def profile_time_formats(landed: DataFrame) -> DataFrame:
    """Return the value count and timestamp range for each time field and format.

    Only ``date_time`` and ``date`` values become timestamps in bronze; ``partial`` and ``invalid``
    values become null.
    """
    field_structs = (
        F.struct(
            F.lit(resource).alias("owner"),
            F.lit(field).alias("field_name"),
            F.col(f"doc.{field}").alias("text"),
        )
        for field, resource in _TIME_FIELDS.items()
    )
    text = F.col("text")
    time_values = (
        parse_page_records(
            landed, _TIME_FIELDS_SCHEMA, sorted(set(_TIME_FIELDS.values()))
        )
        .select("resource_type", F.explode_outer("records").alias("doc"))
        .filter("doc IS NOT NULL")
        .select("resource_type", F.inline(F.array(*field_structs)))
        .filter("owner = resource_type")
        .withColumns({"date_time": parse_date_time(text), "midnight": parse_date(text)})
    )
    time_format = (
        F.when(text.isNull() | (text == ""), "missing")
        .when(F.isnotnull("date_time"), "date_time")
        .when(F.isnotnull("midnight"), "date")
        .when(is_partial_date(text), "partial")
        .otherwise("invalid")
    )
    timestamp = F.coalesce("date_time", "midnight")
    return time_values.groupBy(
        "resource_type", "field_name", time_format.alias("form")
    ).agg(
        F.count("*").alias("value_count"),
        F.min(timestamp).alias("earliest"),
        F.max(timestamp).alias("latest"),
    )


def profile_field_presence(loads: Mapping[str, DataFrame]) -> DataFrame:
    """Count each top-level JSON field by type and ingestion date, with its first-seen date."""
    group_keys = ["resource_type", "ingestion_date"]
    payloads = union_labelled(loads, lambda df: df.select("ingestion_date", "raw_json"))
    exploded_fields = F.posexplode_outer(F.from_json("raw_json", "map<string, string>"))
    fields = payloads.select(
        *group_keys, exploded_fields.alias("position", "field_name", "value")
    )

    # Each source row yields exactly one position of 0 or null, so the same pass can count rows.
    counts = fields.groupBy(*group_keys, "field_name").agg(
        F.count("*").alias("present_count"),
        F.count_if(F.isnull("value")).alias("null_count"),
        F.count_if(F.zeroifnull("position") == 0).alias("rows_begun"),
    )
    field_window = Window.partitionBy("resource_type", "field_name")
    metrics = {
        "row_count": F.sum("rows_begun").over(Window.partitionBy(*group_keys)),
        "first_seen": F.min("ingestion_date").over(field_window),
    }
    return (
        counts.withColumns(metrics).filter("field_name IS NOT NULL").drop("rows_begun")
    )
