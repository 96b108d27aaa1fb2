"""Numeric observation values per patient and per code."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.functions.quantities import finite_number, is_json_number
from chartlake.operators.latest import latest
from chartlake.operators.sizes import materialize_if_needed
from chartlake.raw.pages import parse_page_records
from chartlake.versions import current_records

_MEASUREMENT_SCHEMA = (
    "id: string, code: struct<coding: array<struct<code: string, display: string>>>,"
    " subject: struct<reference: string>, valueQuantity: struct<value: variant, unit: string>"
)


def get_latest_readings(observations: DataFrame) -> DataFrame:
    """Return the latest two numeric readings and the reading count per subject, code and unit.

    Spark applies the rank limit in every task before the shuffle, so even a monitored patient's
    series sends at most two rows per task to its window partition.
    """
    series_keys = ["subject_reference", "code_code", "value_unit"]
    readings = materialize_if_needed(
        current_records(
            observations, *series_keys, "effective_datetime", "value_quantity"
        )
        .withColumn("number", finite_number(F.col("value_quantity")))
        .dropna(
            subset=["subject_reference", "code_code", "effective_datetime", "number"]
        )
        .select(
            F.struct(*series_keys).alias("series"), "id", "effective_datetime", "number"
        )
    )
    window = Window.partitionBy("series").orderBy(
        F.desc("effective_datetime"), F.desc("id")
    )
    latest_two = readings.withColumn("rank", F.row_number().over(window)).filter(
        "rank <= 2"
    )
    latest_readings = latest_two.select(
        "series",
        "rank",
        F.col("id").alias("observation_id"),
        F.col("effective_datetime").alias("latest_time"),
        F.col("number").alias("latest_value"),
        F.lead("effective_datetime").over(window).alias("previous_time"),
        F.lead("number").over(window).alias("previous_value"),
    ).filter("rank = 1")
    counts = readings.groupBy("series").agg(F.count("*").alias("reading_count"))
    return (
        latest_readings.join(counts, "series")
        .select("series.*", "*")
        .drop("series", "rank")
    )


def summarize_with_zeros(landed_pages: DataFrame) -> DataFrame:
    """Summarise landed numeric observations per code and unit, including zero values."""
    coding = F.get("doc.code.coding", 0)
    value = F.col("doc.valueQuantity.value")
    order_cols = ["ingestion_date", "extraction_timestamp", "file_path", "position"]
    records = (
        parse_page_records(landed_pages, _MEASUREMENT_SCHEMA, ["Observation"])
        .select("*", F.posexplode_outer("records").alias("position", "doc"))
        .select(
            "doc.id",
            *order_cols,
            coding["code"].alias("code_code"),
            coding["display"].alias("code_display"),
            F.col("doc.valueQuantity.unit").alias("value_unit"),
            F.col("doc.subject.reference").alias("subject_reference"),
            F.when(is_json_number(value), value.try_cast("double")).alias(
                "value_number"
            ),
        )
    )
    return (
        latest(records.filter("id IS NOT NULL"), ["id"], order_cols)
        .filter("value_number IS NOT NULL")
        .groupBy("code_code", "code_display", "value_unit")
        .agg(
            F.count("*").alias("observation_count"),
            F.count_if(F.col("value_number") == 0).alias("zero_count"),
            F.count_distinct("subject_reference").alias("unique_patients"),
            F.avg("value_number").alias("avg_value"),
            F.min("value_number").alias("min_value"),
            F.max("value_number").alias("max_value"),
        )
    )
