"""Ingest API responses as raw pages and record the ingestion runs in the run log."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.lakehouse import Lakehouse
from chartlake.operators.membership import anti_join_keys
from chartlake.operators.sizes import fits_one_task
from chartlake.raw.fetches import (
    select_accepted_pages,
    validate_pages,
    build_run_log_rows,
)
from chartlake.session import run_concurrently
from chartlake.sources.scratch import materialize, materialized
from chartlake.sources.tables import FOLDER, Batch, StagedWrite, Table

# Maximum manifest rows (about 200 bytes each) to broadcast when joining to the response bodies.
BROADCAST_PAGES = 320_000

_RESPONSE_KEYS = ["run_id", "response_id"]

log = logging.getLogger(__name__)


def land_responses(
    lake: Lakehouse, responses: DataFrame, batch: Batch | None = None
) -> DataFrame:
    """Upsert accepted pages, append to the run log and return all pages for the affected days.

    Page writes are idempotent. Reprocessing the same responses appends to the run log again unless
    both calls use the same ``batch``. A run is logged only after its pages are committed.
    """
    resources = lake.config.resources
    with materialized(validate_pages(responses, lake.config.paging)) as validated:
        selected = validated.filter(F.col("resource_type").isin(*resources))
        pages = join_page_content(select_accepted_pages(selected), responses)
        stored_pages, staged_log = run_concurrently(
            lake.spark,
            partial(_upsert_pages, lake.raw_pages, pages),
            partial(lake.run_log.stage, build_run_log_rows(validated, resources)),
        )
    lake.run_log.publish(lake.run_log.snapshot(), [staged_log], batch=batch)
    return stored_pages


def join_page_content(manifest: DataFrame, responses: DataFrame) -> list[DataFrame]:
    """Join the manifest to each page's ``content``, in chunks to avoid shuffling the content.

    Each chunk covers a group of response files whose manifest is small enough to broadcast.
    """
    successful = responses.filter("http_status = 200")
    columns = (
        *_RESPONSE_KEYS,
        "api_url",
        "received_at AS extraction_timestamp",
        "body AS content",
    )
    if fits_one_task(responses):
        return [manifest.join(successful.selectExpr(*columns), _RESPONSE_KEYS)]
    try:
        source_file = successful.metadataColumn("_metadata")["file_path"]
    except AnalysisException:
        source_file = F.lit("")
    file_group = _assign_file_groups(successful, F.xxhash64(source_file))
    response_groups = successful.select(*_RESPONSE_KEYS, file_group.alias("share"))
    grouped_manifest = materialize(manifest.join(response_groups, _RESPONSE_KEYS))

    parts = []
    for group_id, page_count in grouped_manifest.groupBy("share").count().collect() or [
        (0, 0)
    ]:
        chunk = grouped_manifest.filter(F.col("share") == group_id).drop("share")
        chunk = F.broadcast(chunk) if page_count <= BROADCAST_PAGES else chunk
        parts.append(
            chunk.join(
                successful.filter(file_group == group_id).selectExpr(*columns),
                _RESPONSE_KEYS,
            )
        )
    return parts


def _assign_file_groups(responses: DataFrame, file_key: Column) -> Column:
    """Return each file's group ID. Only single-file groups can exceed ``BROADCAST_PAGES`` rows."""
    file_counts = responses.select(file_key.alias("key")).groupBy("key").count()
    lower_bounds, remaining_capacity = [], 0
    for key, row_count in sorted(file_counts.collect()):
        if row_count > remaining_capacity:
            lower_bounds.append(key)
            remaining_capacity = BROADCAST_PAGES
        remaining_capacity -= row_count
    return F.size(
        F.filter(F.lit(lower_bounds).cast("array<bigint>"), lambda key: key <= file_key)
    )


def _upsert_pages(table: Table, parts: Sequence[DataFrame]) -> DataFrame:
    """Upsert pages by path, rewriting only the folders that contain superseded pages.

    Pages share Parquet files, partitioned by type and day and sorted by path, hence by site. A
    file or folder per site and day would create billions of small files.
    """

    def stage_pages(pages: DataFrame) -> StagedWrite:
        return table.stage(pages.sortWithinPartitions(*table.partition_by, "file_path"))

    snapshot, stale_folders = table.snapshot(), []
    staged = run_concurrently(
        table.spark, *(partial(stage_pages, pages) for pages in parts)
    )
    log.info("landed %d pages", sum(part.row_count for part in staged))
    columns = staged[0].columns
    partitions = set().union(*(part.partitions for part in staged))
    if existing_folders := snapshot.folders_in(partitions):
        folders = existing_folders + [
            folder for part in staged for folder in part.folders
        ]
        with materialized(
            _find_superseded_pages(table.scan_located(columns, folders))
        ) as superseded:
            stale_folders = [
                folder for (folder,) in superseded.select(FOLDER).distinct().collect()
            ]
            staged = [
                replace(s, folders=sorted({*s.folders} - {*stale_folders}))
                for s in staged
            ]
            if stale_folders:
                retained_pages = anti_join_keys(
                    table.scan_located(columns, stale_folders), superseded
                )
                staged.append(stage_pages(retained_pages.drop(FOLDER)))
    table.publish(snapshot, staged, replacing=stale_folders)
    return table.scan(columns, table.snapshot().folders_in(partitions))


def _find_superseded_pages(pages: DataFrame) -> DataFrame:
    """Return the folder and path of duplicate pages, excluding the latest response per path."""
    latest_first = Window.partitionBy("file_path").orderBy(
        *map(F.desc, _RESPONSE_KEYS), FOLDER
    )
    ranked = pages.select(
        FOLDER, "file_path", F.row_number().over(latest_first).alias("rank")
    )
    return ranked.filter("rank > 1").drop("rank")
