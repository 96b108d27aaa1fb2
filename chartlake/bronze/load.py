"""Load landed pages into one typed bronze table per resource type."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.bronze.flatten import flatten_entries
from chartlake.lakehouse import BronzeTable, Lakehouse
from chartlake.operators.membership import anti_join_keys
from chartlake.operators.sizes import fits_one_task
from chartlake.raw.pages import select_page_files
from chartlake.schemas import bronze_columns
from chartlake.session import map_concurrently
from chartlake.sources.splits import Route, stage_split
from chartlake.sources.tables import Batch, Snapshot, StagedWrite, Table
from chartlake.versions import load_days

log = logging.getLogger(__name__)

_SMALL_LOAD_TASKS = 8
_REJECTED = "Rejected"
_QUARANTINE_COLUMNS = (
    "file_path",
    "entry_index",
    "extraction_timestamp",
    "reason",
    "rejected_text",
)


class WriteMode(Enum):
    """How a load handles the existing rows of a bronze table."""

    OVERWRITE = "overwrite"
    REPLACE_DAYS = "replace_days"
    REPLACE_PAGES = "replace_pages"
    APPEND = "append"


@dataclass(frozen=True)
class LoadResult:
    """Summary of a single load into a bronze table."""

    row_count: int
    days: tuple[str, ...]
    quarantined: int


def load_pages(
    lake: Lakehouse,
    landed: DataFrame,
    resources: Sequence[str] | None = None,
    mode: WriteMode = WriteMode.OVERWRITE,
    batch: Batch | None = None,
) -> dict[str, LoadResult]:
    """Flatten the pages of some or all resource types into their bronze tables.

    Duplicates and resources without an id are loaded. Malformed pages and entries with no resource
    of their folder's type are quarantined. A single job reads, flattens and writes all the data.
    Each table commits a given ``batch`` at most once.

    With ``OVERWRITE`` or ``REPLACE_DAYS``, a table with no incoming rows is left unchanged. With
    ``REPLACE_PAGES``, each page replaces only the rows with its file path, even if it is empty.
    """
    tables = {
        resource: lake.bronze(resource)
        for resource in resources or lake.config.resources
    }
    routes = {}
    for resource, table in tables.items():
        routes[resource] = Route(table, list(bronze_columns(resource)))
        routes[resource + _REJECTED] = Route(table.quarantine, _QUARANTINE_COLUMNS)
    route_key = F.concat(
        "resource_type", F.when(F.col("is_record"), "").otherwise(_REJECTED)
    )
    keep_zero = lake.config.keep_zero_quantities
    keep_digits = lake.config.keep_decimal_digits
    entries = flatten_entries(
        _repartition_small_input(landed), list(tables), keep_zero, keep_digits
    )
    staged = stage_split(entries, route_key, routes)

    def publish(resource: str) -> LoadResult:
        rows = staged[resource]
        rejects = staged[resource + _REJECTED]
        pages = select_page_files(landed, [resource])
        return _write_rows_and_rejects(
            tables[resource], rows, rejects, pages, mode, batch
        )

    return map_concurrently(lake.spark, publish, tables)


def _repartition_small_input(landed: DataFrame) -> DataFrame:
    """Repartition single-task input by resource type and day. Larger input is not shuffled."""
    if not fits_one_task(landed):
        return landed
    return landed.repartition(
        _SMALL_LOAD_TASKS, F.regexp_extract("file_path", "/(.*)/", 1)
    )


def _write_rows_and_rejects(
    table: BronzeTable,
    rows: StagedWrite,
    rejects: StagedWrite,
    pages: DataFrame,
    mode: WriteMode,
    batch: Batch | None,
) -> LoadResult:
    """Commit rejects before valid rows, so a failure between the commits cannot lose rejects."""
    quarantine_snapshot = table.quarantine.snapshot()
    if mode is WriteMode.OVERWRITE:
        table.quarantine.publish(
            quarantine_snapshot, [rejects], quarantine_snapshot.folders, batch
        )
    else:
        candidate_folders = (
            [] if mode is WriteMode.APPEND else quarantine_snapshot.folders
        )
        _replace_pages(
            table.quarantine,
            quarantine_snapshot,
            rejects,
            candidate_folders,
            pages,
            batch,
        )

    snapshot = table.snapshot()
    if mode is WriteMode.REPLACE_PAGES and snapshot.folders:
        partition_folders = snapshot.folders_in(
            {f"ingestion_date={day}" for day in load_days(pages)}
        )
        _replace_pages(table, snapshot, rows, partition_folders, pages, batch)
    elif mode is WriteMode.APPEND or not rows.row_count:
        table.publish(snapshot, [rows], [], batch)
    else:
        replaced_folders = (
            snapshot.folders
            if mode is WriteMode.OVERWRITE
            else snapshot.folders_in(rows.partitions)
        )
        table.publish(snapshot, [rows], replaced_folders, batch)

    days = sorted(
        partition.removeprefix("ingestion_date=") for partition in rows.partitions
    )
    result = LoadResult(rows.row_count, tuple(days), rejects.row_count)
    log.info("loaded %s: %s", table.location.path, result)
    return result


def _replace_pages(
    table: Table,
    snapshot: Snapshot,
    rows: StagedWrite,
    candidate_folders: Sequence[str],
    pages: DataFrame,
    batch: Batch | None,
) -> None:
    """Add the staged rows, rewriting matching candidate folders to drop the pages' old rows."""
    paths = pages.select("file_path").distinct()
    folders = (
        []
        if snapshot.holds(batch)
        else table.folders_with_keys(snapshot.columns, candidate_folders, paths)
    )
    staged = [rows]
    if folders:
        staged.append(
            table.stage(anti_join_keys(table.scan(snapshot.columns, folders), paths))
        )
    table.publish(snapshot, staged, folders, batch)
