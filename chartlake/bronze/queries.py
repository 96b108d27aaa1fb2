"""Bronze-layer jobs over a folder of extracts. Jobs that write use a sandbox lakehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.bronze.deliveries import read_delivered_pages, load_deliveries_in_order
from chartlake.bronze.load import WriteMode, load_pages
from chartlake.bronze.profiles import profile_field_presence, profile_time_formats
from chartlake.bronze.selection import deduplicate, filter_recently_updated
from chartlake.config import load_config
from chartlake.lakehouse import Lakehouse
from chartlake.operators.frames import conform_to_schema, union_all
from chartlake.plans.setup import ensure_tables
from chartlake.schemas import ENTRY_LISTING_SCHEMA, RESOURCE_TYPES, bronze_columns
from chartlake.session import map_concurrently
from chartlake.sources.extracts import Extracts
from chartlake.sources.scratch import create_scratch_folder
from chartlake.sources.tables import Table


def bronze_patient_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the landed Patient resources into their bronze table and return it."""
    return _load_resource(spark, data_dir, "Patient")


def bronze_encounter_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the landed Encounter resources into their bronze table and return it."""
    return _load_resource(spark, data_dir, "Encounter")


def bronze_observation_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the landed Observation resources into their bronze table and return it."""
    return _load_resource(spark, data_dir, "Observation")


def bronze_condition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the landed Condition resources into their bronze table and return it."""
    return _load_resource(spark, data_dir, "Condition")


def bronze_layer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all four bronze tables and count rows, ids and source files per type and day."""
    lake = Lakehouse.sandbox(spark)
    results = load_pages(lake, Extracts(spark, data_dir).landed_pages())
    group_keys = ["resource_type", "ingestion_date"]
    bronze_rows = union_all(
        lake.bronze(name).read().select(*group_keys, "id", "file_path")
        for name in results
    )
    return bronze_rows.groupBy(*group_keys).agg(
        F.count("*").alias("record_count"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count_if(F.isnull("id")).alias("null_ids"),
        F.count_distinct("file_path").alias("source_files"),
    )


def bronze_partition_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload date partitions of an Observation table and compare row counts before and after."""
    lake = Lakehouse.sandbox(spark)
    extracts = Extracts(spark, data_dir)
    table = lake.bronze("Observation")
    table.overwrite(
        conform_to_schema(extracts.loads("Observation"), bronze_columns("Observation"))
    )
    counts_before = (
        table.read().groupBy("ingestion_date").agg(F.count("*").alias("rows_before"))
    )
    results = load_pages(
        lake, extracts.landed_pages(), ["Observation"], WriteMode.REPLACE_DAYS
    )
    counts_after = (
        table.read()
        .groupBy("ingestion_date")
        .agg(
            F.count("*").alias("rows_after"),
            F.count_distinct("id").alias("distinct_ids"),
        )
    )
    is_reloaded = F.col("ingestion_date").isin(list(results["Observation"].days))
    return (
        counts_before.join(counts_after, "ingestion_date", "right")
        .fillna(0)
        .withColumn("reloaded", is_reloaded)
    )


def bronze_delivery_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load site runs in delivery order and return the bronze rows with their delivery number."""
    lake = Lakehouse.sandbox(spark)
    ensure_tables(lake)
    load_deliveries_in_order(lake, Extracts(spark, data_dir).api_responses())
    bronze_rows = union_all(
        conform_to_schema(lake.bronze(name).read(), ENTRY_LISTING_SCHEMA)
        for name in RESOURCE_TYPES
    )
    return bronze_rows.join(read_delivered_pages(lake), "file_path")


def bronze_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest bronze row per id and return it with its row count before deduplication."""
    folder = create_scratch_folder(spark)
    extracts = Extracts(spark, data_dir)

    def write_deduplicated(resource: str) -> DataFrame:
        loads = extracts.loads(resource)
        target = Table(folder / resource.lower())
        Table(folder / f"{resource.lower()}_rejects").overwrite(
            loads.filter("id IS NULL")
        )
        target.overwrite(deduplicate(loads))
        return target.read().select(
            "resource_type",
            "id",
            "ingestion_date",
            "extraction_timestamp",
            "raw_json",
            "copies",
            "distinct_payloads",
        )

    return union_all(
        map_concurrently(spark, write_deduplicated, RESOURCE_TYPES).values()
    )


def incremental_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the resources updated within each type's incremental lookback window."""
    return filter_recently_updated(
        Extracts(spark, data_dir).all_loads(), load_config().incremental_days
    )


def datetime_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile clinical time formats and count the values that cannot be parsed as timestamps."""
    return profile_time_formats(Extracts(spark, data_dir).landed_pages())


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the resources containing each top-level JSON field per ingestion date."""
    return profile_field_presence(Extracts(spark, data_dir).all_loads())


def _load_resource(spark: SparkSession, data_dir: str, resource: str) -> DataFrame:
    lake = Lakehouse.sandbox(spark)
    load_pages(lake, Extracts(spark, data_dir).landed_pages(), [resource])
    return lake.bronze(resource).read()
