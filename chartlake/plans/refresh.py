"""A resumable refresh of the raw, bronze, silver and gold layers.

Completed stages are logged per resource type and skipped on restart. Every stage is idempotent,
so a failure between completing a stage and logging it is also safe. Runs are incremental: they
read from the earliest date with new data onward instead of rescanning all landed data.
"""

import logging
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from datetime import date
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.bronze.load import WriteMode, load_pages
from chartlake.gold.views import publish_views
from chartlake.lakehouse import Lakehouse
from chartlake.plans.setup import ensure_tables
from chartlake.plans.stage_log import StageResult, Stage, StageLog
from chartlake.raw.ingestion import land_responses
from chartlake.session import map_concurrently
from chartlake.silver.merge import MergeStats, prepare_merge
from chartlake.sources.tables import Batch

log = logging.getLogger(__name__)


@dataclass
class RefreshAttempt:
    """A single attempt to refresh all layers from API ``responses`` or ``landed`` pages.

    New versions are effective from ``day``. Another attempt with the same ``name``, which defaults
    to that date, resumes the run. An initial run can be seeded with external ``histories``.
    """

    lake: Lakehouse
    day: date
    responses: DataFrame | None = None
    landed: DataFrame | None = None
    histories: Mapping[str, DataFrame] = field(default_factory=dict)
    name: str | None = None

    def __post_init__(self) -> None:
        if (self.responses is None) == (self.landed is None):
            raise ValueError("give either responses or landed pages")
        self.name = self.name or self.day.isoformat()
        self.merges: dict[str, MergeStats] = {}
        self._batch = Batch(f"run {self.name}")
        self._stage_log = StageLog(self.lake.stage_log, self.name)
        self._logging = Lock()

    def run(self) -> dict[str, MergeStats]:
        """Run all pending stages and return stats for the merges performed by this attempt."""
        if not self._open("silver"):
            log.warning(
                "run %s has finished before; new input needs a new name", self.name
            )
        for stage in self.stages(merges_at_once=True):
            log.info("run %s finished %s %s", self.name, *stage)
        return self.merges

    def stages(self, merges_at_once: bool = False) -> Iterator[Stage]:
        """Run the pending stages in order, yielding each once it is committed and logged.

        Raw and bronze process all resource types in one pass over their input. Silver merges run
        sequentially or concurrently, and each commits independently. Views are published last.
        """
        ensure_tables(self.lake)
        if self.responses is not None and (resources := self._open("raw")):
            yield from self._finish("raw", self._land(resources))
        if resources := self._open("bronze"):
            yield from self._finish("bronze", self._flatten(resources))
        if merges_at_once:
            yield from map_concurrently(
                self.lake.spark, self._merge, self._open("silver")
            ).values()
        else:
            yield from map(self._merge, self._open("silver"))
        if self.lake.config.schema:
            publish_views(self.lake)

    def _open(self, layer: str) -> list[str]:
        finished = self._stage_log.finished
        return [
            name
            for name in self.lake.config.resources
            if Stage(layer, name) not in finished
        ]

    def _finish(self, layer: str, results: Mapping[str, StageResult]) -> list[Stage]:
        stage_results = {
            Stage(layer, resource): result for resource, result in results.items()
        }
        with self._logging:
            self._stage_log.record(stage_results)
        return list(stage_results)

    def _land(self, resources: list[str]) -> dict[str, StageResult]:
        resource_stats = (
            land_responses(self.lake, self.responses, self._batch)
            .groupBy("resource_type")
            .agg(F.sum("entry_count"), F.min("partition_date"))
        )
        results = {
            resource: StageResult(*stats)
            for resource, *stats in resource_stats.collect()
        }
        return {
            resource: results.get(resource, StageResult()) for resource in resources
        }

    def _flatten(self, resources: list[str]) -> dict[str, StageResult]:
        pages = self.landed
        if pages is None:
            is_new = F.lit(False)
            for resource in resources:
                date_filter = self._since(Stage("raw", resource), "partition_date")
                is_new |= (F.col("resource_type") == resource) & date_filter
            pages = self.lake.raw_pages.read().filter(is_new)
        load_results = load_pages(
            self.lake, pages, resources, WriteMode.REPLACE_PAGES, self._batch
        )
        return {
            resource: StageResult(result.row_count, min(result.days, default=None))
            for resource, result in load_results.items()
        }

    def _merge(self, resource: str) -> Stage:
        date_filter = self._since(Stage("bronze", resource), "ingestion_date")
        loads = self.lake.bronze(resource).read().filter(date_filter)
        table = self.lake.silver(resource)
        history = (
            None
            if table.snapshot().holds(self._batch)
            else self.histories.get(resource)
        )
        stats = prepare_merge(table, loads, self.day, history).publish(self._batch)
        self.merges[resource] = stats
        return self._finish("silver", {resource: StageResult(stats.source_records)})[0]

    def _since(self, upstream_stage: Stage, date_column: str) -> Column:
        """Build a filter for dates on or after the earliest one the upstream stage wrote.

        Later dates are included so that late-arriving data cannot restore stale values.
        """
        return F.col(date_column) >= self._stage_log.finished[upstream_stage].first_day
