"""Quarantine pages and entries that cannot be loaded, to prevent silent data loss."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from chartlake.raw.pages import explode_page_entries
from chartlake.sources.splits import Route, stage_split
from chartlake.sources.tables import Table

log = logging.getLogger(__name__)

REJECT_REASONS = ("corrupt_page", "no_resource", "wrong_type", "missing_id")

_ENTRY_LOCATION_COLUMNS = (
    "file_path",
    "entry_index",
    "resource_type",
    "ingestion_date",
)
QUARANTINE_COLUMNS = (*_ENTRY_LOCATION_COLUMNS, "reason", "rejected_text")
VALID_ENTRY_COLUMNS = (
    *_ENTRY_LOCATION_COLUMNS,
    "id",
    "raw_json",
    "api_url",
    "extraction_timestamp",
)


def validate_and_quarantine(
    landed_pages: DataFrame, valid_table: Table, quarantine_table: Table
) -> dict[str, int]:
    """Validate entries, overwrite both output tables and return rejection counts by reason."""
    reject_metrics = Observation()
    counts = (
        F.count_if(F.col("reason") == reason).alias(reason) for reason in REJECT_REASONS
    )
    entries = (
        explode_page_entries(landed_pages)
        .drop("doc", "is_record")
        .observe(reject_metrics, *counts)
    )
    routes = {
        "passed": Route(valid_table, VALID_ENTRY_COLUMNS),
        "rejected": Route(quarantine_table, QUARANTINE_COLUMNS),
    }
    route_key = F.when(F.isnull("reason"), "passed").otherwise("rejected")
    staged = stage_split(entries, route_key, routes)
    for name, (table, _) in routes.items():
        snapshot = table.snapshot()
        table.publish(snapshot, [staged[name]], replacing=snapshot.folders)
    log.info(
        "%d entries passed; set aside: %s",
        staged["passed"].row_count,
        reject_metrics.get,
    )
    return reject_metrics.get
