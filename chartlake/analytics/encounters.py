"""Encounter analytics: point-in-time patient attributes, observation facts, episodes and volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.links import (
    parse_reference_id,
    patient_reference,
    extract_json_reference,
)
from chartlake.functions.times import utc_date
from chartlake.operators.graphs import trace_roots
from chartlake.operators.sizes import materialize_if_needed
from chartlake.operators.skew import salted_join
from chartlake.operators.temporal import as_of_join, build_validity_timeline
from chartlake.versions import (
    current_ids,
    current_records,
    hot_ids,
    hot_subjects,
    versions_for_ordering,
)


def with_patient_as_of(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Join each encounter to its patient's attributes as of the encounter's UTC start date."""
    attributes = ["gender", "address_city", "address_state"]
    timeline = build_validity_timeline(
        versions_for_ordering(patients).withColumn(
            "subject_reference", patient_reference()
        ),
        key="subject_reference",
        tie_break=["extraction_timestamp", "raw_json"],
        columns=attributes,
        hot=hot_ids(patients),
    )
    current_encounters = current_records(
        encounters, "subject_reference", "period_start"
    )
    joined = as_of_join(
        current_encounters.withColumn("day", utc_date("period_start")),
        timeline,
        key="subject_reference",
        time="day",
        state="version",
        hot=hot_subjects(encounters),
    )
    return joined.select(
        F.col("id").alias("encounter_id"),
        "subject_reference",
        "period_start",
        F.col("version.valid_from").alias("patient_valid_from"),
        *(f"version.{name}" for name in attributes),
    )


def build_observation_facts(
    encounters: DataFrame, observations: DataFrame
) -> DataFrame:
    """Compute the observation count, distinct code count and time range for each encounter."""
    current_encounters = materialize_if_needed(
        current_records(encounters, "class_code", "period_start", "period_end")
    )
    readings = current_records(
        observations,
        "code_code",
        "effective_datetime",
        pointer=extract_json_reference("encounter"),
    ).select(
        parse_reference_id("pointer", "Encounter").alias("id"),
        "code_code",
        "effective_datetime",
    )
    observed_at = F.col("effective_datetime")
    is_outside_period = (observed_at < F.col("period_start")) | (
        observed_at > F.col("period_end")
    )
    facts = (
        salted_join(
            materialize_if_needed(readings.filter("id IS NOT NULL")),
            current_encounters,
            ["id"],
        )
        .groupBy("id")
        .agg(
            F.count("*").alias("observation_count"),
            F.count_distinct("code_code").alias("distinct_codes"),
            F.min(observed_at).alias("first_observation"),
            F.max(observed_at).alias("last_observation"),
            F.count_if(is_outside_period).alias("outside_period"),
        )
    )
    all_encounters = current_encounters.select("id", "class_code").join(
        facts, "id", "left"
    )
    return all_encounters.fillna(0).withColumnRenamed("id", "encounter_id")


def build_volume_rollup(encounters: DataFrame) -> DataFrame:
    """Roll up encounters, patients and mean duration by UTC month and class, month, and overall."""
    start_date = utc_date("period_start")
    end_date = utc_date("period_end")
    duration_days = F.when(
        F.col("period_end") >= F.col("period_start"), F.datediff(end_date, start_date)
    )
    started_encounters = (
        current_records(
            encounters, "class_code", "subject_reference", "period_start", "period_end"
        )
        .filter("period_start IS NOT NULL")
        .withColumns(
            {"start_month": F.trunc(start_date, "month"), "days": duration_days}
        )
    )

    # A rollup of empty input has no grand total, so add an all-null row that the aggregates ignore.
    null_row = encounters.sparkSession.range(1, numPartitions=1).drop("id")
    grouping_level = F.grouping("start_month") + F.grouping("class_code")
    totals = (
        started_encounters.unionByName(null_row, allowMissingColumns=True)
        .rollup("start_month", "class_code")
        .agg(
            grouping_level.cast("int").alias("total_level"),
            F.count("id").alias("encounters"),
            F.count_distinct("subject_reference").alias("unique_patients"),
            F.avg("days").alias("avg_duration_days"),
        )
        .filter("encounters > 0 OR total_level = 2")
    )
    return totals.select("total_level", *totals.drop("total_level").columns)


def resolve_episodes(encounters: DataFrame) -> DataFrame:
    """Resolve each encounter to its ``partOf`` root, or flag it if a cycle leaves it with none."""
    ids = current_ids(encounters)
    parent_edges = (
        current_records(encounters, pointer=extract_json_reference("partOf"))
        .select(
            F.col("id").alias("node"),
            parse_reference_id("pointer", "Encounter").alias("parent"),
        )
        .filter("parent IS NOT NULL")
    )
    descendants = trace_roots(
        salted_join(materialize_if_needed(parent_edges), ids.toDF("parent"), ["parent"])
    )
    sizes = (
        descendants.filter("root IS NOT NULL")
        .groupBy("root")
        .agg((F.count("*") + 1).alias("size"))
    )
    root_nodes = sizes.withColumns({"node": F.col("root"), "depth": F.lit(0)})
    hierarchy = salted_join(descendants, sizes, ["root"], "left").unionByName(
        root_nodes
    )

    is_standalone = F.isnull("node")
    root_id = F.when(is_standalone, F.col("id")).otherwise(F.col("root"))
    return ids.join(hierarchy, F.col("id") == F.col("node"), "left").select(
        F.col("id").alias("encounter_id"),
        root_id.alias("root_id"),
        F.when(is_standalone, 0).otherwise(F.col("depth")).cast("int").alias("depth"),
        F.when(is_standalone, 1).otherwise(F.col("size")).alias("episode_size"),
        root_id.isNull().alias("in_loop"),
    )
