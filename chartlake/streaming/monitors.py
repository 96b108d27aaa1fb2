"""Streams that keep small tables of running figures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartlake.functions.links import subject_id
from chartlake.functions.times import utc_date
from chartlake.operators.membership import semi_join_keys
from chartlake.raw.pages import with_parsed_entries
from chartlake.sources.tables import Batch, Table
from chartlake.streaming.runner import start_batches

LATE_AFTER_DAYS = 30


def hourly_responses(responses: DataFrame) -> DataFrame:
    """Responses, failures and delivered entries per resource type and UTC hour."""
    is_ok = F.col("http_status") == 200
    hourly = (
        with_parsed_entries(responses, F.when(is_ok, F.col("body")))
        .groupBy("resource_type", F.window("received_at", "1 hour").alias("hour_start"))
        .agg(
            F.count("*").alias("responses"),
            F.count_if(F.isnull("http_status")).alias("timeouts"),
            F.count_if(~is_ok).alias("http_errors"),
            F.count_if(is_ok & ~F.col("is_readable")).alias("bad_bodies"),
            F.zeroifnull(F.sum("entry_count")).alias("entries"),
        )
    )
    return hourly.withColumn("hour_start", F.col("hour_start.start"))


def start_fetch_monitor(
    table: Table, responses: DataFrame, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Keep ``hourly_responses`` in a table. The state grows by four small rows an hour."""

    def handle(figures: DataFrame, batch: Batch) -> None:
        # A batch that comes again is computed again, because only that saves the stream's state.
        base = table.snapshot()
        table.publish(base, [table.stage(figures)], base.folders, batch)

    return start_batches(
        hourly_responses(responses), handle, checkpoint, every, "complete"
    )


def start_arrival_monitor(
    table: Table,
    observations: DataFrame,
    patients: DataFrame,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Keep per load day how many observations came late, undated or for an unknown patient."""

    def handle(arrivals: DataFrame, batch: Batch) -> None:
        figures = _arrivals_per_patient(arrivals, patients)
        if table.exists():
            figures = figures.unionByName(table.read())
        totals = figures.groupBy("ingestion_date", "patient_known").agg(
            *(F.sum(name).alias(name) for name in ("observations", "undated", "late")),
            F.max("max_lag_days").alias("max_lag_days"),
        )
        table.overwrite(totals, batch)

    lag = F.datediff(
        F.col("ingestion_date").cast("date"), utc_date("effective_datetime")
    )
    lagged = observations.select(
        subject_id().alias("id"), "ingestion_date", lag.alias("lag")
    )
    return start_batches(lagged, handle, checkpoint, every)


def _arrivals_per_patient(arrivals: DataFrame, patients: DataFrame) -> DataFrame:
    """A batch shrinks to one row per patient id and day before it meets the patients it names."""
    counted = arrivals.groupBy("id", "ingestion_date").agg(
        F.count("*").alias("observations"),
        F.count_if(F.isnull("lag")).alias("undated"),
        F.count_if(F.col("lag") > LATE_AFTER_DAYS).alias("late"),
        F.max("lag").alias("max_lag_days"),
    )
    current = patients.filter("is_current").select("id")
    known = semi_join_keys(current, arrivals.select("id").distinct()).distinct()
    matched = counted.join(known.withColumn("patient_known", F.lit(True)), "id", "left")
    return matched.fillna(False, ["patient_known"]).drop("id")
