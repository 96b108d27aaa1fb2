"""Lakehouse layout: tables, their storage locations and their catalog names."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.config import Config, SilverSpec, load_config
from chartlake.sources import catalog
from chartlake.sources.location import Location
from chartlake.sources.scratch import create_scratch_folder
from chartlake.sources.tables import Snapshot, Table

LAYERS = ("raw", "bronze", "silver", "gold")

SECTION_COLUMN = "section"


class BronzeTable(Table):
    """A table partitioned by ingestion date, with a quarantine table for invalid page content."""

    def __init__(self, location: Location, sql_name: str | None = None):
        super().__init__(location, ["ingestion_date"], sql_name)
        self.quarantine = Table(location.with_suffix("_quarantine"))


class SilverTable(Table):
    """A table with merge rules, a rejects table for rows with missing keys, and a change feed.

    Current rows are partitioned by the month they became valid, and closed rows have a separate
    partition. A merge rewrites only the folders that contain a current row for a changed key.
    The empty table can be seeded by name through SQL; after that, only merges modify it.
    """

    def __init__(
        self, location: Location, spec: SilverSpec, sql_name: str | None = None
    ):
        super().__init__(location, [SECTION_COLUMN], sql_name)
        self.spec = spec
        self.rejects = Table(location.with_suffix("_rejects"))
        self.feed = Table(location.with_suffix("_feed"))

    def arranged(self, df: DataFrame) -> DataFrame:
        if SECTION_COLUMN in df.columns:
            return df
        if not self.spec.versioned:
            return df.withColumn(
                SECTION_COLUMN, F.expr("'loaded-' || left(ingestion_date, 7)")
            )
        columns = self.spec.columns
        month = F.expr(f"'current-' || left(string({columns.valid_from}), 7)")
        return df.withColumn(
            SECTION_COLUMN, F.when(F.col(columns.is_current), month).otherwise("closed")
        )

    def current_folders(self, snapshot: Snapshot) -> list[str]:
        return sorted(set(snapshot.folders) - set(self.closed_folders(snapshot)))

    def closed_folders(self, snapshot: Snapshot) -> list[str]:
        return snapshot.folders_in({f"{SECTION_COLUMN}=closed"})

    def register(self, snapshot: Snapshot, unchanged: Sequence[str] = ()) -> None:
        """Set the catalog location to a glob of all folders, so merges are also atomic in SQL."""
        if self.sql_name and snapshot.columns:
            seed_folder = f"{snapshot.sql_write}/{SECTION_COLUMN}=inserted"
            (self.location / seed_folder).make_folder()
            folders = dict.fromkeys([*snapshot.folders, seed_folder])
            glob_pattern = (
                f"{{{','.join(folders)}}}" if len(folders) > 1 else seed_folder
            )
            catalog.set_table_location(
                self.sql_name, self.location / glob_pattern, snapshot.columns
            )

    def _fit_for_catalog(self, snapshot: Snapshot) -> Snapshot:
        return snapshot


class Lakehouse:
    """Stateless accessor for the tables defined by a configuration."""

    def __init__(self, spark: SparkSession, config: Config):
        if not config.root:
            raise ValueError("the configuration names no root folder")
        self.spark = spark
        self.config = config
        self.root = Location(spark, config.root).qualified()
        if config.schema:
            catalog.create_schema(config.schema, self.root / "catalog")
        self.raw_pages = Table(
            self.folder("raw") / "pages", ["resource_type", "partition_date"]
        )
        self.run_log = Table(
            self.root / "logs/runs", sql_name=self.sql_name(config.run_log_table)
        )
        self.stage_log = Table(self.root / "logs/stages", file_format="json")

    @classmethod
    def sandbox(
        cls, spark: SparkSession, job: str | None = None, **overrides: Any
    ) -> Lakehouse:
        """Create an empty lakehouse in shared scratch storage, for working on copies of data.

        If ``job`` is given, the sandbox gets its own catalog schema, ``<configured schema>_<job>``.
        """
        config = load_config(root=create_scratch_folder(spark).path, **overrides)
        return cls(
            spark, replace(config, schema=f"{config.schema}_{job}" if job else None)
        )

    def folder(self, layer: str) -> Location:
        """Return the configured location of a layer or of ``checkpoints``."""
        path = getattr(self.config.paths, layer)
        is_absolute = re.match(r"/|[\w+.-]+:", path)
        return (
            Location(self.spark, path).qualified() if is_absolute else self.root / path
        )

    def sql_name(self, table: str) -> str | None:
        return f"{self.config.schema}.{table}" if self.config.schema else None

    def bronze(self, resource: str) -> BronzeTable:
        name = resource.lower()
        return BronzeTable(
            self.folder("bronze") / name, self.sql_name(f"bronze_{name}")
        )

    def silver(self, name: str) -> SilverTable:
        """Return the silver table for a resource type or any other configured table name."""
        name = name.lower()
        location = self.folder("silver") / name
        return SilverTable(
            location, self.config.silver[name], self.sql_name(f"silver_{name}")
        )

    def gold(self, name: str) -> Table:
        return Table(self.folder("gold") / name, sql_name=self.sql_name(f"gold_{name}"))

    def stream_checkpoint(self, stream: str) -> str:
        return (self.folder("checkpoints") / stream).path
