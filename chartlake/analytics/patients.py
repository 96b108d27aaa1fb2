"""Patient-level analytics: care utilisation and record linkage."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from chartlake.functions.links import parse_reference_id, subject_id
from chartlake.functions.times import age_in
from chartlake.operators.graphs import connected_components
from chartlake.operators.sizes import materialize_if_needed
from chartlake.operators.skew import salted_join
from chartlake.versions import current_ids, current_records

_LINKS_SCHEMA = "link array<struct<other: struct<reference: string>>>"


def build_encounter_facts(patients: DataFrame, encounters: DataFrame) -> DataFrame:
    """Compute each patient's encounter count and time range, counting corrected encounters once."""
    encounter_stats = _group_by_patient(encounters, "period_start").agg(
        F.count("*").alias("total_encounters"),
        F.min("period_start").alias("first_encounter"),
        F.max("period_start").alias("last_encounter"),
    )
    demographics = current_records(patients, "name_family", "gender", "birth_date")
    return (
        demographics.withColumnRenamed("id", "patient_id")
        .join(encounter_stats, "patient_id", "left")
        .fillna(0)
    )


def build_overview(histories: Mapping[str, DataFrame], year: int) -> DataFrame:
    """Build one wide row per patient with demographics and aggregates for each resource type."""
    encounter_stats = _group_by_patient(histories["Encounter"], "period_start").agg(
        F.count("*").alias("encounter_count"),
        F.max("period_start").alias("last_encounter"),
    )
    observation_stats = _group_by_patient(
        histories["Observation"], "effective_datetime"
    ).agg(
        F.count("*").alias("observation_count"),
        F.max("effective_datetime").alias("last_observation"),
    )
    condition_stats = _group_by_patient(histories["Condition"], "clinical_status").agg(
        F.count("*").alias("condition_count"),
        F.count_if(F.col("clinical_status") == "active").alias("active_conditions"),
    )
    overview = current_records(histories["Patient"], "gender", "birth_date").select(
        F.col("id").alias("patient_id"), "gender", age_in(year).alias("age")
    )
    for stats in (encounter_stats, observation_stats, condition_stats):
        overview = overview.join(stats, "patient_id", "left")
    count_cols = [
        "encounter_count",
        "observation_count",
        "condition_count",
        "active_conditions",
    ]
    return overview.fillna(0, count_cols).select(
        "patient_id", "gender", "age", *count_cols, "last_encounter", "last_observation"
    )


def find_linked_records(patients: DataFrame) -> DataFrame:
    """Return ``patient_id`` and ``group_id`` for records transitively linked to a smaller id.

    Links are undirected. Links to an id with no current row are ignored.
    """
    references = F.from_json("raw_json", _LINKS_SCHEMA)["link"]["other"]["reference"]
    links = (
        current_records(patients, pointers=references)
        .select(F.col("id").alias("origin"), F.explode("pointers").alias("pointer"))
        .select("origin", parse_reference_id("pointer", "Patient").alias("id"))
    )
    edges = salted_join(materialize_if_needed(links), current_ids(patients), ["id"])
    return connected_components(edges).toDF("patient_id", "group_id")


def assign_link_groups(patients: DataFrame) -> DataFrame:
    """Label each patient with the minimum id and the size of its group of linked records."""
    members = find_linked_records(patients)
    sizes = members.groupBy("group_id").agg((F.count("*") + 1).alias("group_size"))
    representatives = sizes.withColumn("patient_id", F.col("group_id"))
    assignments = salted_join(members, sizes, ["group_id"]).unionByName(representatives)
    all_patients = (
        current_ids(patients).toDF("patient_id").join(assignments, "patient_id", "left")
    )
    return all_patients.select(
        "patient_id",
        F.coalesce("group_id", "patient_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def _group_by_patient(history: DataFrame, *columns: str) -> GroupedData:
    """Select ``columns`` from the current records and group by the referenced ``patient_id``."""
    records = current_records(history, "subject_reference", *columns)
    patient_records = records.withColumn("patient_id", subject_id()).filter(
        "patient_id IS NOT NULL"
    )
    return patient_records.groupBy("patient_id")
