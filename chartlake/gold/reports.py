"""Standard reports built on the gold views."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.operators.frames import union_labelled
from chartlake.operators.sequences import SequenceSpec, top_n_rows

_UTC_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def get_top_conditions(condition_analysis: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most common conditions, with a 1-based rank in ``place``."""
    tiebreakers = map(
        F.asc_nulls_last, ("code_code", "code_display", "clinical_status")
    )
    return top_n_rows(
        condition_analysis, [F.desc("condition_count"), *tiebreakers], limit, "place"
    )


def filter_patients_older_than(demographics: DataFrame, age: int) -> DataFrame:
    return demographics.filter(F.col("age") > age)


def rank_observations_by_count(observation_summary: DataFrame) -> DataFrame:
    """Rank all observation statistics by descending count, with the rank in ``place``.

    Displays and units are free text, so cardinality is unbounded and rows are numbered in slices.
    """
    sort_keys = [-F.col("observation_count")]
    for name in ("code_code", "code_display", "value_unit"):
        sort_keys += [F.isnull(name), name]
    keyed_df = observation_summary.withColumn("_order", F.struct(*sort_keys))
    ranked_df = SequenceSpec([], ["_order"], number="place").in_slices(keyed_df)
    return ranked_df.select("place", *observation_summary.columns).orderBy("place")


def count_view_rows(views: Mapping[str, DataFrame]) -> DataFrame:
    row_count = F.count("*").alias("row_count")
    return union_labelled(views, lambda df: df.agg(row_count), "view_name")


def preview_views(views: Mapping[str, DataFrame], limit: int = 10) -> DataFrame:
    """Return up to ``limit`` arbitrary rows per view as JSON, with microsecond UTC timestamps."""
    row_json = F.to_json(F.struct("*"), _UTC_JSON_OPTIONS).alias("row_json")
    samples_df = union_labelled(
        views, lambda df: df.limit(limit).select(row_json), "view_name"
    )
    row_number = F.row_number().over(
        Window.partitionBy("view_name").orderBy("row_json")
    )
    return samples_df.select("view_name", row_number.alias("sample_number"), "row_json")
