"""Run each streaming job over a full extract, in several micro-batches with a mid-stream restart."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chartlake.lakehouse import Lakehouse
from chartlake.operators.frames import conform_to_schema, union_all
from chartlake.schemas import ENTRY_LISTING_SCHEMA
from chartlake.sources.extracts import EXTRACT_SCHEMAS, Extracts
from chartlake.sources.tables import Table
from chartlake.streaming.conditions import start_condition_analysis
from chartlake.streaming.ingest import start_bronze, start_first_seen, start_silver
from chartlake.streaming.monitors import start_arrival_monitor, start_fetch_monitor
from chartlake.streaming.runner import replay_as_stream

# Target input size per bucket of the condition state table.
_BUCKET_BYTES = 1024**3
_MIN_BUCKETS = 16


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten pages into the bronze tables as they land and return the ingested rows."""
    lake = Lakehouse.sandbox(spark)
    _replay_extract(spark, data_dir, "landed_pages", partial(start_bronze, lake))
    tables = map(lake.bronze, lake.config.resources)
    return union_all(
        conform_to_schema(table.read(), ENTRY_LISTING_SCHEMA) for table in tables
    )


def stream_pages_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the versioned patient table up to date from landed pages and return it."""
    lake = Lakehouse.sandbox(spark, resources=["Patient"])
    _replay_extract(spark, data_dir, "landed_pages", partial(start_silver, lake))
    table = lake.silver("Patient")
    return table.read().select("id", *table.spec.tracked, *table.spec.columns.types)


def stream_observation_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed observations by id and version."""
    lake = Lakehouse.sandbox(spark)
    table = Table(lake.folder("bronze") / "observation_versions")
    start_query = partial(
        start_first_seen, table, checkpoint=lake.stream_checkpoint("first_seen")
    )
    _replay_extract(spark, data_dir, "observation_loads", start_query)
    columns = ("id", "version_id", "ingestion_date", "extraction_timestamp", "raw_json")
    return table.read().select(*columns)


def stream_fetch_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the API responses per hour and resource type: volume, failures and entries."""
    lake = Lakehouse.sandbox(spark)
    table = lake.gold("fetch_monitor")
    start_query = partial(
        start_fetch_monitor, table, checkpoint=lake.stream_checkpoint("fetches")
    )
    _replay_extract(spark, data_dir, "api_responses", start_query)
    return table.read()


def stream_gold_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the condition analysis, retracting counts for superseded records."""
    lake = Lakehouse.sandbox(spark)
    gold = lake.gold("live_condition_analysis")
    state_location = lake.folder("gold") / "counted_conditions"
    input_bytes = Extracts(spark, data_dir).location("condition_loads").size()
    start_query = partial(
        start_condition_analysis,
        gold,
        state_location,
        checkpoint=lake.stream_checkpoint("conditions"),
        buckets=max(_MIN_BUCKETS, input_bytes // _BUCKET_BYTES),
    )
    _replay_extract(spark, data_dir, "condition_loads", start_query)
    return gold.read()


def stream_observation_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the streamed observations per day that arrive late or reference an unknown patient."""
    lake = Lakehouse.sandbox(spark)
    table = lake.gold("observation_arrivals")
    checkpoint = lake.stream_checkpoint("arrivals")
    patients_df = Extracts(spark, data_dir).history("Patient")
    start_query = partial(
        start_arrival_monitor, table, patients=patients_df, checkpoint=checkpoint
    )
    _replay_extract(spark, data_dir, "observation_loads", start_query)
    return table.read()


def _replay_extract(
    spark: SparkSession,
    data_dir: str,
    table: str,
    start_query: Callable[[DataFrame], StreamingQuery],
) -> None:
    replay_as_stream(
        Extracts(spark, data_dir).location(table), EXTRACT_SCHEMAS[table], start_query
    )
