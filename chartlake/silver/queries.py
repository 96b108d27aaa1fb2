"""Silver-layer jobs that read a directory of extracts and run on copies in a sandbox lakehouse."""

from collections.abc import Callable
from contextlib import closing
from dataclasses import asdict, astuple
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlake.config import load_config
from chartlake.lakehouse import Lakehouse, SilverTable
from chartlake.operators import scd2
from chartlake.operators.frames import literal_table, union_all, union_labelled
from chartlake.operators.latest import latest
from chartlake.schemas import FLAT_COLUMNS, RESOURCE_TYPES
from chartlake.session import map_concurrently
from chartlake.silver.catch_up import catch_up, prepare_pending_days, publish_day
from chartlake.silver.details import build_detail_tables, unpivot_details
from chartlake.silver.freshest import merge_by_last_updated
from chartlake.silver.merge import MergeStats, PreparedMerge, merge, prepare_merge
from chartlake.silver.preview import find_undetected_changes, pending_changes
from chartlake.silver.repair import repair_history
from chartlake.silver.replay import backfill, restate
from chartlake.silver.retention import PurgeStats, purge_expired
from chartlake.silver.takeover import DriftStats, migrate_legacy_history
from chartlake.sources.extracts import Extracts
from chartlake.versions import CURRENT_ROW_PREDICATE, VERSION_ORDER, load_days

MERGE_DAY = date(2025, 6, 15)
RETENTION_CUTOFF = date(2025, 1, 1)

# Shared by all four bronze tables; each hashes only the columns present in its schema.
SHARED_HASH_COLUMNS = (
    "name_family",
    "gender",
    "birth_date",
    "status",
    "clinical_status",
    "code_code",
    "subject_reference",
    "period_start",
    "value_quantity",
)

_VALIDITY_COLUMNS = ("is_current", "valid_from", "valid_to")


def silver_patient_merge(
    spark: SparkSession, data_dir: str, day: date = MERGE_DAY
) -> DataFrame:
    """Merge the patient loads into the patient history and return the resulting table."""
    return _merge_into_history(Lakehouse.sandbox(spark), data_dir, "Patient", day)


def silver_encounter_merge(
    spark: SparkSession, data_dir: str, day: date = MERGE_DAY
) -> DataFrame:
    """Merge the encounter loads into the encounter history and return the resulting table."""
    return _merge_into_history(Lakehouse.sandbox(spark), data_dir, "Encounter", day)


def silver_observation_merge(
    spark: SparkSession, data_dir: str, day: date = MERGE_DAY
) -> DataFrame:
    """Merge the observation loads into the observation history and return the resulting table."""
    return _merge_into_history(Lakehouse.sandbox(spark), data_dir, "Observation", day)


def silver_condition_merge(
    spark: SparkSession, data_dir: str, day: date = MERGE_DAY
) -> DataFrame:
    """Merge the condition loads into the condition history and return the resulting table."""
    return _merge_into_history(Lakehouse.sandbox(spark), data_dir, "Condition", day)


def silver_merge_exact_compare(
    spark: SparkSession, data_dir: str, day: date = MERGE_DAY
) -> DataFrame:
    """Merge patients, comparing each tracked column to catch changes the record hash misses."""
    lake = Lakehouse.sandbox(spark, silver={"patient": {"exact_compare": True}})
    merged_df = _merge_into_history(lake, data_dir, "Patient", day)
    return merged_df.select(
        "id",
        *lake.config.silver["patient"].tracked,
        "ingestion_date",
        *_VALIDITY_COLUMNS,
    )


def silver_initial_load(
    spark: SparkSession, data_dir: str, day: date = MERGE_DAY
) -> DataFrame:
    """Create the silver observation table from its initial load."""
    table = Lakehouse.sandbox(spark).silver("Observation")
    merge(table, Extracts(spark, data_dir).loads("Observation"), day)
    return _read_without_payload(table, "Observation")


def silver_layer_merge(
    spark: SparkSession, data_dir: str, day: date = MERGE_DAY
) -> DataFrame:
    """Merge all four loads into their histories and report the metrics for each merge.

    The merges are staged concurrently and published sequentially, patients first.
    """
    lake = Lakehouse.sandbox(spark)
    extracts = Extracts(spark, data_dir)

    def prepare(name: str) -> PreparedMerge:
        return prepare_merge(
            lake.silver(name), extracts.loads(name), day, extracts.history(name)
        )

    reports = {}
    for resource, prepared in map_concurrently(spark, prepare, RESOURCE_TYPES).items():
        reports[resource] = _merge_report(prepared.table, prepared.publish())
    return union_labelled(reports)


def silver_merge_rerun(
    spark: SparkSession, data_dir: str, day: date = MERGE_DAY
) -> DataFrame:
    """Run the encounter merge on two consecutive days to show that it is idempotent."""
    table = Lakehouse.sandbox(spark).silver("Encounter")
    extracts = Extracts(spark, data_dir)
    loads = extracts.loads("Encounter")
    first_report = _merge_report(
        table, merge(table, loads, day, extracts.history("Encounter"))
    )
    second_report = _merge_report(table, merge(table, loads, day + timedelta(days=1)))
    return union_all(
        report.select(F.lit(run_number).alias("run_number"), "*")
        for run_number, report in enumerate((first_report, second_report), start=1)
    ).drop("rejected_records", "closed_versions")


def silver_catch_up_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate crash recovery while merging the condition backlog day by day.

    The first attempt stops with the middle day's files staged but unpublished, as after a crash.
    The second attempt resumes using only the persisted table state.
    """
    lake = _backlog_sandbox(spark, "condition")
    extracts = Extracts(spark, data_dir)
    table = lake.silver("Condition")
    loads = extracts.loads("Condition")
    table.overwrite(scd2.with_record_hash(extracts.history("Condition"), table.spec))
    days = load_days(loads)
    with closing(prepare_pending_days(table, loads)) as first_attempt:
        for day, prepared in first_attempt:
            if day == days[(len(days) - 1) // 2]:
                break
            publish_day(day, prepared)

    reopened = Lakehouse(spark, lake.config).silver("Condition")
    catch_up(reopened, loads)
    return reopened.read().select(
        "id", *FLAT_COLUMNS["Condition"], "ingestion_date", *_VALIDITY_COLUMNS
    )


def silver_late_day_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate late-arriving data: backfill patients without the second load day, then restate."""
    table = Lakehouse.sandbox(spark).silver("Patient")
    loads = Extracts(spark, data_dir).loads("Patient")
    is_late = F.col("ingestion_date").isin(
        [day.isoformat() for day in load_days(loads)[1:2]]
    )
    backfill(table, loads.filter(~is_late))
    restate(table, loads, arrived=loads.filter(is_late))
    return table.read().select(
        "id", *table.spec.tracked, "record_hash", *_VALIDITY_COLUMNS
    )


def silver_change_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the four merges, classifying each id as new, changed, unchanged or absent."""
    extracts = Extracts(spark, data_dir)
    specs = load_config().silver

    def preview(name: str) -> DataFrame:
        return pending_changes(
            extracts.loads(name), extracts.history(name), specs[name.lower()]
        )

    return union_labelled(map_concurrently(spark, preview, RESOURCE_TYPES))


def silver_untracked_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source changes that the merges would not detect, by id and column."""
    extracts = Extracts(spark, data_dir)
    specs = load_config().silver

    def compare(name: str) -> DataFrame:
        spec = specs[name.lower()]
        columns = list(FLAT_COLUMNS[name])
        return find_undetected_changes(
            extracts.loads(name), extracts.history(name), spec, columns
        )

    return union_labelled(map_concurrently(spark, compare, RESOURCE_TYPES))


def record_hash_shared_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash the rows of all four loads using a shared column list, skipping missing columns."""

    def hash_rows(loads: DataFrame) -> DataFrame:
        hash_columns = scd2.hashed_columns(loads, SHARED_HASH_COLUMNS)
        return loads.select(
            "id",
            "ingestion_date",
            "extraction_timestamp",
            F.lit(",".join(hash_columns)).alias("hashed_columns"),
            scd2.record_hash(loads, hash_columns).alias("record_hash"),
        )

    return union_labelled(Extracts(spark, data_dir).all_loads(), hash_rows)


def silver_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the four histories from scratch using all load days, and list the versions."""
    extracts = Extracts(spark, data_dir)
    histories = _build_all(
        spark, lambda table, resource: backfill(table, extracts.loads(resource))
    )

    # A replay produces at most one version per id per day, so window partitions stay small.
    row_number = F.row_number().over(Window.partitionBy("id").orderBy("valid_from"))
    columns = [
        row_number.alias("version_number"),
        "extraction_timestamp",
        "record_hash",
        *_VALIDITY_COLUMNS,
    ]
    return union_labelled(histories, lambda df: df.select("id", *columns))


def silver_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the four histories so each id has contiguous versions, and list the versions."""
    extracts = Extracts(spark, data_dir)
    histories = _build_all(
        spark, lambda table, resource: repair_history(table, extracts.history(resource))
    )
    columns = [
        "id",
        "version_number",
        "extraction_timestamp",
        *_VALIDITY_COLUMNS,
        "was_repaired",
    ]
    return union_labelled(histories, lambda df: df.select(*columns))


def silver_composite_key_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a status history per patient and diagnosis with the configured key and column names."""
    table = Lakehouse.sandbox(spark).silver("diagnosis_status")
    backfill(table, Extracts(spark, data_dir).loads("Condition"))
    return table.read().select(
        *table.spec.keys, *table.spec.tracked, *astuple(table.spec.columns)
    )


def silver_upsert_unversioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into an unversioned (SCD1) table that holds one row per observation."""
    table = Lakehouse.sandbox(spark).silver("observation_latest")
    extracts = Extracts(spark, data_dir)
    loads = extracts.loads("Observation")
    current_df = extracts.history("Observation").filter(CURRENT_ROW_PREDICATE)
    merge_action = F.lit("kept").alias("merge_action")
    table.overwrite(
        latest(current_df, ["id"], VERSION_ORDER).select(*loads.columns, merge_action)
    )
    merge(table, loads, MERGE_DAY)
    return table.read().select(
        "id", *FLAT_COLUMNS["Observation"], "ingestion_date", "merge_action"
    )


def silver_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge observation loads day by day and return the change feed of closed and inserted rows."""
    lake = _backlog_sandbox(spark, "observation")
    extracts = Extracts(spark, data_dir)
    table = lake.silver("Observation")
    table.overwrite(scd2.with_record_hash(extracts.history("Observation"), table.spec))
    catch_up(table, extracts.loads("Observation"), with_feed=True)
    data_columns = (
        "id",
        *FLAT_COLUMNS["Observation"],
        "extraction_timestamp",
        "record_hash",
    )
    return table.feed.read().select(
        "merge_date", "change_type", *data_columns, *_VALIDITY_COLUMNS
    )


def silver_freshest_merge(
    spark: SparkSession, data_dir: str, day: date = MERGE_DAY
) -> DataFrame:
    """Merge all four loads by the server's update time and report the outcome for each id."""
    lake = Lakehouse.sandbox(spark)
    extracts = Extracts(spark, data_dir)
    lineage = ("last_updated", "ingestion_date", "extraction_timestamp")

    def merge_and_count(name: str) -> DataFrame:
        table = lake.silver(name)
        result_df = merge_by_last_updated(
            table, extracts.loads(name), day, extracts.history(name)
        )
        counts = (
            F.count("*").alias("total_rows"),
            F.count_if("is_current").alias("current_rows"),
        )
        outcomes_df = result_df.select("id", *lineage, "outcome", "stale_copy_skipped")
        return outcomes_df.join(table.read().groupBy("id").agg(*counts), "id")

    return union_labelled(map_concurrently(spark, merge_and_count, RESOURCE_TYPES))


def silver_detail_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the name, address, identifier and coding detail tables and return them unpivoted."""
    tables = build_detail_tables(
        Lakehouse.sandbox(spark), Extracts(spark, data_dir).histories()
    )
    return union_all(unpivot_details(table.read()) for table in tables.values())


def legacy_history_takeover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the legacy histories by re-flattening them, and count drifted rows per column."""
    lake = Lakehouse.sandbox(spark)
    extracts = Extracts(spark, data_dir)
    drift = map_concurrently(
        spark,
        lambda name: migrate_legacy_history(
            lake.silver(name), extracts.legacy(name), name
        ),
        RESOURCE_TYPES,
    )
    rows = [
        (name, column, *stats)
        for name in drift
        for column, stats in drift[name].items()
    ]
    schema = {"resource_type": "string", "column_name": "string"}
    return literal_table(
        spark, schema | dict.fromkeys(DriftStats._fields, "bigint"), rows
    )


def patient_retention_purge(
    spark: SparkSession, data_dir: str, cutoff: date = RETENTION_CUTOFF
) -> DataFrame:
    """Purge patients with no data ingested since the cutoff from copies of the four histories."""
    lake = Lakehouse.sandbox(spark)
    extracts = Extracts(spark, data_dir)
    tables = {name: lake.silver(name) for name in RESOURCE_TYPES}
    map_concurrently(
        spark, lambda name: tables[name].overwrite(extracts.history(name)), tables
    )
    purge_stats = purge_expired(tables, extracts.all_loads(), cutoff)
    schema = {"resource_type": "string"} | dict.fromkeys(PurgeStats._fields, "bigint")
    return literal_table(
        spark, schema, [(name, *counts) for name, counts in purge_stats.items()]
    )


def _backlog_sandbox(spark: SparkSession, table_name: str) -> Lakehouse:
    """Create a sandbox that allows backdating, so all load days merge even if extracts overlap."""
    return Lakehouse.sandbox(spark, silver={table_name: {"allow_backdating": True}})


def _merge_into_history(
    lake: Lakehouse, data_dir: str, resource: str, day: date
) -> DataFrame:
    table = lake.silver(resource)
    extracts = Extracts(lake.spark, data_dir)
    merge(table, extracts.loads(resource), day, extracts.history(resource))
    return _read_without_payload(table, resource)


def _read_without_payload(table: SilverTable, resource: str) -> DataFrame:
    lineage = ("extraction_timestamp", "ingestion_date")
    return table.read().select(
        "id", *FLAT_COLUMNS[resource], *lineage, "record_hash", *_VALIDITY_COLUMNS
    )


def _merge_report(table: SilverTable, stats: MergeStats) -> DataFrame:
    """Return a single row with the merge metrics and the table's post-merge row counts."""
    metrics = (
        F.lit(value).cast("bigint").alias(name) for name, value in asdict(stats).items()
    )
    return table.read().agg(
        *metrics,
        F.count("*").alias("total_records"),
        F.count_if("is_current").alias("current_versions"),
    )


def _build_all(
    spark: SparkSession, build: Callable[[SilverTable, str], int]
) -> dict[str, DataFrame]:
    lake = Lakehouse.sandbox(spark)
    map_concurrently(spark, lambda name: build(lake.silver(name), name), RESOURCE_TYPES)
    return {name: lake.silver(name).read() for name in RESOURCE_TYPES}
