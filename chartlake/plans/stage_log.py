"""A persistent log of the completed stages of each run."""

import json
from collections.abc import Mapping
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import functions as F

from chartlake.schemas import Columns
from chartlake.sources.tables import Table, new_write_id

STAGE_LOG_SCHEMA: Columns = {
    "run_name": "string",
    "layer": "string",
    "resource": "string",
    "status": "string",
    "attempt": "int",
    "record_count": "bigint",
    "first_day": "string",
    "logged_at": "timestamp",
}


class Stage(NamedTuple):
    layer: str
    resource: str


class StageResult(NamedTuple):
    """The number of records a stage processed and the earliest date the next stage must read."""

    record_count: int = 0
    first_day: str | None = None


class StageLog:
    """Loads the ``finished`` stages of a named run and records new ones for the current attempt."""

    def __init__(self, table: Table, run_name: str):
        self.table, self.run_name = table, run_name
        log_rows = []
        if table.snapshot().folders:
            log_rows = table.read().filter(F.col("run_name") == run_name).collect()
        self.attempt = 1 + max((row.attempt for row in log_rows), default=0)
        self.finished = {
            Stage(row.layer, row.resource): StageResult(row.record_count, row.first_day)
            for row in log_rows
        }

    def record(self, results: Mapping[Stage, StageResult]) -> None:
        """Append one row per stage in a single commit, bypassing Spark for such a small write."""
        common_fields = {
            "run_name": self.run_name,
            "status": "SUCCESS",
            "attempt": self.attempt,
            "logged_at": datetime.now(UTC).isoformat(),
        }
        lines = [
            json.dumps(common_fields | stage._asdict() | result._asdict())
            for stage, result in results.items()
        ]
        write_id = new_write_id()
        (self.table.location / write_id / "stages.json").create_text("\n".join(lines))
        self.table.publish(
            self.table.snapshot(),
            [self.table.staged(write_id, STAGE_LOG_SCHEMA, len(lines))],
        )
        self.finished.update(results)
