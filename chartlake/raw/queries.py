"""Raw-layer jobs that read a folder of extracts. Any writes go to a sandbox lakehouse."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chartlake.config import load_config
from chartlake.lakehouse import Lakehouse
from chartlake.operators.frames import union_labelled
from chartlake.raw import export
from chartlake.raw.fetches import (
    FETCH_KEYS,
    validate_pages,
    summarise_fetches,
    build_run_log_rows,
)
from chartlake.raw.ingestion import land_responses
from chartlake.raw.pages import landing_totals, build_page_manifest
from chartlake.raw.quarantine import validate_and_quarantine
from chartlake.raw.run_log import daily_health
from chartlake.sources.extracts import Extracts
from chartlake.sources.page_files import read_page_files, write_page_files
from chartlake.sources.scratch import create_scratch_folder
from chartlake.sources.tables import Table


def raw_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest API responses as date-partitioned raw pages, log the runs and list the stored pages."""
    lake = Lakehouse.sandbox(spark)
    land_responses(lake, Extracts(spark, data_dir).api_responses())
    return lake.raw_pages.read().select(
        "file_path",
        *FETCH_KEYS,
        "partition_date",
        "page_number",
        "api_url",
        "extraction_timestamp",
        "entry_count",
    )


def raw_ingestion_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each run's entry count per resource type to the run log and return the full log."""
    lake = Lakehouse.sandbox(spark)
    extracts = Extracts(spark, data_dir)
    lake.run_log.overwrite(extracts.run_log())
    validated = validate_pages(extracts.api_responses(), lake.config.paging)
    lake.run_log.append(build_run_log_rows(validated, lake.config.resources))
    return lake.run_log.read()


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each paginated fetch's progress and stop reason, to identify fetches to retry."""
    paging = load_config().paging
    return summarise_fetches(
        validate_pages(Extracts(spark, data_dir).api_responses(), paging), paging
    )


def landed_page_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed pages with their resource type, date, page number, lineage and entry count."""
    return build_page_manifest(Extracts(spark, data_dir).landed_pages())


def landing_folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate the raw directory tree on disk and count its pages per resource type and day."""
    root = create_scratch_folder(spark).path
    write_page_files(Extracts(spark, data_dir).landed_pages(), root)
    return landing_totals(read_page_files(spark, root))


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine corrupt pages and invalid entries and list them with their rejection reason."""
    folder = create_scratch_folder(spark)
    valid_table = Table(folder / "passed")
    quarantine_table = Table(folder / "quarantine")
    validate_and_quarantine(
        Extracts(spark, data_dir).landed_pages(), valid_table, quarantine_table
    )
    return quarantine_table.read().select(
        "file_path", "entry_index", "ingestion_date", "reason"
    )


def paginate_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each type's current ids into the offset-based pages one ingestion run would fetch."""
    paginate = partial(export.first_pages, paging=load_config().paging)
    return union_labelled(Extracts(spark, data_dir).histories(), paginate)


def export_bundle_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all current resources as numbered JSON bundles, then read back and list the pages."""
    lake = Lakehouse.sandbox(spark)
    table = export.get_export_table(lake.root / "export")
    histories = Extracts(spark, data_dir).histories()
    table.overwrite(export.build_bundle_pages(histories, lake.config.paging.page_size))
    return export.build_export_manifest(table.read())


def run_log_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count runs and records per resource type and day, including days with no runs."""
    return daily_health(Extracts(spark, data_dir).run_log())
