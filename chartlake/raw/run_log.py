"""Run log health metrics for detecting stalled ingestion."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.functions.times import utc_date


def daily_health(run_log: DataFrame) -> DataFrame:
    """Count runs and records per resource and UTC day, for every day in the log's date range.

    Exact duplicate rows are counted once. ``days_since_data`` is the number of days since records
    were last ingested for the resource.
    """
    daily_counts = (
        run_log.distinct()
        .groupBy("resource", utc_date("logged_at").alias("log_date"))
        .agg(
            F.count("*").alias("runs"),
            F.count_if(F.col("record_count") == 0).alias("empty_runs"),
            F.sum("record_count").alias("records"),
        )
    )
    date_range = run_log.agg(
        F.sequence(utc_date(F.min("logged_at")), utc_date(F.max("logged_at")))
    )
    date_spine = (
        run_log.select("resource")
        .distinct()
        .withColumn("days", date_range.scalar())
        .select("resource", F.explode("days").alias("log_date"))
    )
    filled = date_spine.join(daily_counts, ["resource", "log_date"], "left").fillna(0)
    date_with_data = F.when(F.col("records") > 0, F.col("log_date"))
    last_data_date = F.max(date_with_data).over(
        Window.partitionBy("resource").orderBy("log_date")
    )
    return filled.withColumn("days_since_data", F.datediff("log_date", last_data_date))
