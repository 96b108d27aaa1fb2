"""Integrity checks for version chains and patient references."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.functions.digests import wide_digest
from chartlake.functions.links import patient_reference
from chartlake.operators.frames import union_labelled


def find_version_chain_violations(histories: Mapping[str, DataFrame]) -> DataFrame:
    """Count SCD Type 2 violations per table, id and rule.

    The flattened columns are derived from the JSON, so rows are duplicates if their JSON hash,
    ingestion metadata and validity columns match. Rows are aggregated to distinct intervals per id
    before sorting, so the size of each window partition is bounded by the date range.
    """
    key_cols = ["id", "resource_type"]
    dedup_cols = ["extraction_timestamp", "ingestion_date", "is_current"]
    versions = union_labelled(
        histories,
        lambda df: df.select("id", "valid_from", "valid_to", "raw_json", *dedup_cols),
    )
    intervals = versions.groupBy(*key_cols, "valid_from", "valid_to").agg(
        F.count("*").alias("stored"),
        F.count_if("is_current").alias("open"),
        F.count_distinct(*dedup_cols, *wide_digest("raw_json")).alias("different"),
    )

    window = Window.partitionBy(*key_cols).orderBy(
        "valid_from", F.asc_nulls_last("valid_to")
    )
    valid_to = F.col("valid_to")
    next_start = F.col("next_start")
    current_count = F.sum("open")
    overlaps_next = next_start.isNotNull() & (
        valid_to.isNull() | (valid_to > next_start)
    )
    counts_by_id = (
        intervals.withColumn("next_start", F.lead("valid_from").over(window))
        .groupBy(*key_cols)
        .agg(
            F.sum("stored").alias("null_id"),
            (current_count == 0).cast("bigint").alias("no_current"),
            F.when(current_count > 1, current_count).alias("many_current"),
            (F.sum("stored") - F.sum("different")).alias("repeated_row"),
            F.count_if(valid_to < next_start).alias("gap"),
            F.count_if(overlaps_next).alias("overlap"),
        )
    )
    rule_applies = F.isnull("id") == (F.col("problem") == "null_id")
    unpivoted = counts_by_id.unpivot(
        ["resource_type", "id"], None, "problem", "occurrences"
    )
    return unpivoted.filter(rule_applies & (F.col("occurrences") > 0))


def check_subject_references(
    patients: DataFrame, histories: Mapping[str, DataFrame]
) -> DataFrame:
    """Count current rows per resource type by whether and why their patient reference fails.

    Rows are pre-aggregated by reference, so a hot key contributes one row per table to the join.
    """
    reference = F.col("subject_reference")
    has_current = F.col("has_current")
    reference_counts = (
        union_labelled(histories, lambda df: df.filter("is_current").select(reference))
        .groupBy("resource_type", reference)
        .count()
    )
    known_patients = (
        patients.filter("id IS NOT NULL")
        .groupBy(patient_reference().alias("subject_reference"))
        .agg(F.bool_or("is_current").alias("has_current"))
    )
    link_state = (
        F.when(reference.isNull(), "missing")
        .when(has_current, "matched")
        .when(~has_current, "closed_only")
        .when(reference.rlike(r"^Patient/[^/]+\z"), "orphan")
        .otherwise("other_form")
    )
    return (
        reference_counts.join(known_patients, "subject_reference", "left")
        .groupBy("resource_type", link_state.alias("link_state"))
        .agg(
            F.sum("count").alias("row_count"),
            F.count(reference).alias("distinct_references"),
        )
    )
