"""Approximate aggregates for dashboards that shuffle fixed-size sketches instead of raw values."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions.quantities import finite_number
from chartlake.functions.times import utc_date
from chartlake.operators.frames import union_labelled

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard deviations.
_HLL_LG_CONFIG_K = 14

# The relative rank error of a percentile is at most 1 / _PERCENTILE_ACCURACY.
_PERCENTILE_ACCURACY = 1000
_PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# Pre-merge partial sketches in this many groups, so no single task has to read them all.
_MERGE_GROUPS = 256


def estimate_patients_per_code(histories: Mapping[str, DataFrame]) -> DataFrame:
    """Count current rows exactly and estimate distinct subjects per resource type and code."""
    records = union_labelled(
        histories,
        lambda df: df.filter("is_current").select("code_code", "subject_reference"),
    )
    return records.groupBy("resource_type", "code_code").agg(
        F.count("*").alias("record_count"),
        F.hll_sketch_estimate(_subject_sketch()).alias("approx_patients"),
    )


def estimate_value_percentiles(observations: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of numeric values per code and unit."""
    percentiles = F.percentile_approx(
        "number", list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        observations.withColumn("number", finite_number(F.col("value_quantity")))
        .filter("is_current AND number IS NOT NULL")
        .groupBy("code_code", "value_unit")
        .agg(
            F.count("*").alias("value_count"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(_PERCENTILES)
            ),
        )
    )


def estimate_active_patients(
    encounters: DataFrame, observations: DataFrame, days: int = 30
) -> DataFrame:
    """Estimate distinct subjects over the trailing ``days`` for each UTC day with activity.

    Rows are aggregated to one sketch per day, and only the sketches are replicated across windows.
    """
    encounter_events, observation_events = (
        df.filter("is_current").select(
            "subject_reference", utc_date(time_col).alias("day")
        )
        for df, time_col in (
            (encounters, "period_start"),
            (observations, "effective_datetime"),
        )
    )
    daily_sketches = (
        encounter_events.unionByName(observation_events)
        .dropna()
        .groupBy("day")
        .agg(F.count("*").alias("events"), _subject_sketch().alias("sketch"))
    )
    same_day_events = F.when(F.col("day") == F.col("activity_date"), F.col("events"))
    return (
        daily_sketches.withColumn(
            "activity_date", F.explode(F.sequence("day", F.date_add("day", days - 1)))
        )
        .groupBy("activity_date")
        .agg(
            F.sum(same_day_events).alias("activities"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
                f"approx_patients_{days}d"
            ),
        )
        .filter("activities IS NOT NULL")
    )


def find_dominant_subjects(
    histories: Mapping[str, DataFrame], min_share: float = 0.01
) -> DataFrame:
    """Find subjects with at least ``min_share`` of a table's rows, and none with half that or less.

    A frequent-items sketch that tracks 20 / ``min_share`` subjects has an error below
    ``min_share`` / 5, so a threshold of 0.75 * ``min_share`` separates the two groups.
    """
    max_items_tracked = F.lit(int(20 / min_share))
    top_k = F.lit(int(2 / min_share))
    sketch = F.call_function(
        "approx_top_k_accumulate", "subject_reference", max_items_tracked
    )
    merged_sketch = F.call_function("approx_top_k_combine", "sketch", max_items_tracked)
    top_k_by_type = (
        union_labelled(histories, lambda df: df.select("subject_reference").dropna())
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("resource_type", "merge_group")
        .agg(F.count("*").alias("counted"), sketch.alias("sketch"))
        .groupBy("resource_type")
        .agg(
            F.sum("counted").alias("total_rows"),
            F.call_function("approx_top_k_estimate", merged_sketch, top_k).alias("top"),
        )
    )
    top_subjects = F.inline("top").alias("subject_reference", "approx_rows")
    return top_k_by_type.select("resource_type", top_subjects, "total_rows").filter(
        F.col("approx_rows") >= 0.75 * min_share * F.col("total_rows")
    )


def _subject_sketch() -> Column:
    """Build an HLL sketch of subjects, hashed first because the sketch ignores empty strings."""
    subject_hash = F.when(
        F.isnotnull("subject_reference"), F.xxhash64("subject_reference")
    )
    return F.hll_sketch_agg(subject_hash, _HLL_LG_CONFIG_K)
