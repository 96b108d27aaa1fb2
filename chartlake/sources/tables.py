"""Parquet tables with atomic commits.

Spark's overwrite deletes before it writes, so a concurrent read or a crash can expose a partially
written table. Here each write goes to a new folder, and a small versioned manifest then lists the
folders that make up the table::

    <table>/write_id=<random>/<partition>=<value>/part-*.parquet
    <table>/_published/0000000007.json

Files are immutable, and superseded files are retained. A table supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from chartlake.operators.frames import conform_to_schema
from chartlake.operators.membership import semi_join_keys
from chartlake.schemas import Columns, to_ddl
from chartlake.sources import catalog
from chartlake.sources.location import Location
from chartlake.sources.scratch import WRITE_OPTIONS

FOLDER = "_folder"


class Batch(NamedTuple):
    """The idempotency key of a write. Batch numbers increase monotonically per source."""

    source: str
    number: int = 0


@dataclass(frozen=True)
class Snapshot:
    """The table state stored in one manifest. Empty ``columns`` means the table does not exist.

    ``batches`` maps each source to its last committed batch number. The most recent batch came
    from ``last_source`` and wrote ``last_folders``.
    """

    version: int = 0
    columns: Columns = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    last_source: str | None = None
    last_folders: list[str] = field(default_factory=list)

    @property
    def sql_write(self) -> str:
        """The folder where SQL inserts create new partitions while this snapshot is current."""
        return f"write_id=sql{self.version}"

    def holds(self, batch: Batch | None) -> bool:
        return batch is not None and self.batches.get(batch.source, -1) >= batch.number

    def folders_in(self, partitions: Collection[str]) -> list[str]:
        """Return the folders of the partitions, each given as ``column=value[/column=value]``."""
        return [
            folder for folder in self.folders if _partition_of(folder) in partitions
        ]


@dataclass(frozen=True)
class StagedWrite:
    """Data that is written but not yet committed, and so not visible to readers."""

    columns: Columns
    folders: list[str]
    row_count: int

    @property
    def partitions(self) -> set[str]:
        return {_partition_of(folder) for folder in self.folders}


class Table:
    """A versioned table stored at a location.

    With a ``sql_name`` it is also an external catalog table that SQL can read and append to. The
    catalog tracks one folder per partition, so appending to an existing partition then rewrites it.
    """

    def __init__(
        self,
        location: Location,
        partition_by: Sequence[str] = (),
        sql_name: str | None = None,
        file_format: str = "parquet",
    ):
        self.spark = location.spark
        self.location = location
        self.partition_by = tuple(partition_by)
        self.sql_name = sql_name
        self.file_format = file_format
        self._own_writes: set[str] = set()

    def snapshot(self) -> Snapshot:
        manifest = (self.location / "_published").last("*.json")
        if not manifest:
            return Snapshot()
        committed = Snapshot(**json.loads(manifest.read_text()))
        if not self.sql_name:
            return committed
        sql_folders = self.location.glob(self._folder_pattern(committed.sql_write))
        non_empty_folders = [
            folder for folder in sql_folders if (self.location / folder).count("part-*")
        ]
        return replace(committed, folders=committed.folders + non_empty_folders)

    def exists(self) -> bool:
        return bool(self.snapshot().columns)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        snapshot = self.snapshot()
        if not snapshot.columns:
            raise FileNotFoundError(f"no table at {self.location.path}")
        return self.scan(snapshot.columns, snapshot.folders)

    def read_batch(self, batch: Batch) -> DataFrame:
        """Read the rows written by ``batch``, which must be the most recently committed batch."""
        snapshot = self.snapshot()
        if (snapshot.last_source, snapshot.batches.get(batch.source)) != batch:
            raise LookupError(f"{batch} is not the last one in {self.location.path}")
        return self.scan(snapshot.columns, snapshot.last_folders)

    def scan(self, columns: Columns, folders: Sequence[str]) -> DataFrame:
        """Read the given table folders, whether committed or staged."""
        if not folders:
            return conform_to_schema(self.spark.range(0).drop("id"), columns).limit(0)
        paths = [(self.location / folder).path for folder in folders]
        reader = self.spark.read.schema(to_ddl(columns)).option(
            "basePath", self.location.path
        )
        return conform_to_schema(reader.load(paths, self.file_format), columns)

    def scan_located(self, columns: Columns, folders: Sequence[str]) -> DataFrame:
        """Scan the folders and add each row's source folder as the ``FOLDER`` column."""
        path_columns = dict.fromkeys(["write_id", *self.partition_by], "string")
        folder = F.concat_ws(
            "/", *(F.concat_ws("=", F.lit(name), name) for name in path_columns)
        )
        return self.scan(path_columns | columns, folders).select(
            *columns, folder.alias(FOLDER)
        )

    def folders_with(
        self,
        columns: Columns,
        folders: Sequence[str],
        filter_fn: Callable[[DataFrame], DataFrame],
    ) -> list[str]:
        """Return the folders with a row that passes ``filter_fn``, which must retain ``FOLDER``."""
        if not folders:
            return []
        matched_df = filter_fn(self.scan_located(columns, folders))
        return sorted(
            name for (name,) in matched_df.select(FOLDER).distinct().collect()
        )

    def folders_with_keys(
        self,
        columns: Columns,
        folders: Sequence[str],
        keys: DataFrame,
        size: int | None = None,
    ) -> list[str]:
        """Return the folders containing any of the distinct ``keys``, reading only key columns."""
        return self.folders_with(
            columns,
            folders,
            lambda df: semi_join_keys(df[[FOLDER, *keys.columns]], keys, size),
        )

    def arranged(self, df: DataFrame) -> DataFrame:
        """Add any derived partition columns. The base implementation adds none."""
        return df

    def stage(self, df: DataFrame) -> StagedWrite:
        """Write a DataFrame to a new folder without committing it."""
        write_id, metrics = new_write_id(), Observation()
        observed_df = self.arranged(df).observe(metrics, F.count("*").alias("rows"))
        writer = observed_df.write.options(**WRITE_OPTIONS).partitionBy(
            *self.partition_by
        )
        writer.save((self.location / write_id).path, self.file_format)
        self._own_writes.add(write_id)
        return self.staged(write_id, dict(df.dtypes), metrics.get["rows"])

    def staged(self, write_id: str, columns: Columns, row_count: int) -> StagedWrite:
        """Build a ``StagedWrite`` for data already written to the table's ``write_id`` folder."""
        if not row_count:
            return StagedWrite(columns, [], 0)
        return StagedWrite(
            columns, self.location.glob(self._folder_pattern(write_id)), row_count
        )

    def publish(
        self,
        base: Snapshot,
        staged_writes: Sequence[StagedWrite],
        replacing: Collection[str] = (),
        batch: Batch | None = None,
    ) -> None:
        """Atomically commit staged writes in place of ``replacing`` and record the batch.

        Adds nothing if ``base`` already contains the batch. Raises ``FileExistsError`` if another
        writer has committed since ``base`` was read. The schema can change only if no existing
        rows are retained.
        """
        if base.holds(batch):
            # The attempt that committed this batch may have failed before updating the catalog.
            self.register(base)
            return
        retained_folders = sorted(set(base.folders) - set(replacing))
        columns = (
            base.columns
            if retained_folders or not staged_writes
            else staged_writes[0].columns
        )
        for write in staged_writes:
            if write.columns != columns:
                raise ValueError(
                    f"{self.location.path} has {columns}, not {write.columns}"
                )
        new_folders = [folder for write in staged_writes for folder in write.folders]
        snapshot = replace(
            base,
            version=base.version + 1,
            columns=columns,
            folders=retained_folders + new_folders,
        )
        if batch:
            batches = base.batches | {batch.source: batch.number}
            snapshot = replace(
                snapshot,
                batches=batches,
                last_source=batch.source,
                last_folders=new_folders,
            )
        self._point_to(
            self._fit_for_catalog(snapshot) if self.sql_name else snapshot,
            retained_folders,
        )

    def overwrite(self, df: DataFrame, batch: Batch | None = None) -> int:
        """Replace all rows unless the batch is already committed. Return the number written."""
        base = self.snapshot()
        return self._write(base, df, base.folders, batch)

    def append(self, df: DataFrame, batch: Batch | None = None) -> int:
        """Append rows unless the batch is already committed. Return the number written."""
        return self._write(self.snapshot(), df, [], batch)

    def compact(self) -> int:
        """Compact partitions that span multiple folders. Return the number of rows rewritten."""
        base = self.snapshot()
        fragmented_folders, df = self._scattered(base)
        return (
            self._write(base, df, fragmented_folders, None) if fragmented_folders else 0
        )

    def leftovers(self) -> list[str]:
        """Return the paths of orphaned data folders, either superseded or never committed.

        They are not deleted here. Deleting them is safe once all earlier readers and writers finish.
        """
        snapshot = self.snapshot()
        sql_folders = self.location.glob(self._folder_pattern(snapshot.sql_write))
        live_folders = {*snapshot.folders, *snapshot.last_folders, *sql_folders}
        all_folders = self.location.glob(self._folder_pattern("write_id=*"))
        return [
            (self.location / folder).path
            for folder in all_folders
            if folder not in live_folders
        ]

    def erase_own(self, superseded_folders: Sequence[str]) -> list[str]:
        """Delete the superseded folders written by this instance. Return the paths of the rest."""
        skipped_paths = []
        for folder in superseded_folders:
            location = self.location / folder
            if folder.partition("/")[0] in self._own_writes:
                location.file_system.delete(location.hadoop_path, True)
            else:
                skipped_paths.append(location.path)
        return skipped_paths

    def create(self, columns: Columns) -> None:
        """Create or reset the table with the given schema, no rows and no recorded batches."""
        self._point_to(Snapshot(self.snapshot().version + 1, columns))

    def register(
        self, snapshot: Snapshot, unchanged_folders: Sequence[str] = ()
    ) -> None:
        """Sync the catalog table to a snapshot. ``unchanged_folders`` are already registered."""
        if not self.sql_name or not snapshot.columns:
            return
        catalog_location = self.location / snapshot.sql_write
        if snapshot.folders and not self.partition_by:
            catalog_location = self.location / snapshot.folders[0]
        catalog_location.make_folder()
        catalog.set_table_location(
            self.sql_name, catalog_location, snapshot.columns, *self.partition_by
        )
        if self.partition_by:
            paths = {
                _partition_of(f): (self.location / f).path for f in snapshot.folders
            }
            unchanged_folders = [
                (self.location / folder).path for folder in unchanged_folders
            ]
            catalog.sync_partitions(self.spark, self.sql_name, paths, unchanged_folders)

    def ensure_name(self) -> None:
        """Register a stored table whose catalog entry is missing or stale."""
        snapshot = self.snapshot()
        compacted = self._fit_for_catalog(snapshot) if self.sql_name else snapshot
        if compacted == snapshot:
            self.register(snapshot)
        else:
            self._point_to(replace(compacted, version=snapshot.version + 1))

    def _fit_for_catalog(self, snapshot: Snapshot) -> Snapshot:
        """Return an equivalent snapshot compacted to one folder per partition."""
        fragmented_folders, df = self._scattered(snapshot)
        if not fragmented_folders:
            return snapshot
        retained_folders = [
            folder for folder in snapshot.folders if folder not in fragmented_folders
        ]
        return replace(snapshot, folders=retained_folders + self.stage(df).folders)

    def _scattered(self, snapshot: Snapshot) -> tuple[list[str], DataFrame | None]:
        """Return the folders and rows of partitions that span multiple folders."""
        folder_counts = Counter(map(_partition_of, snapshot.folders))
        folders = snapshot.folders_in(
            {partition for partition in folder_counts if folder_counts[partition] > 1}
        )
        if not folders:
            return [], None
        df = self.arranged(self.scan(snapshot.columns, folders))
        return folders, df.hint("rebalance", *self.partition_by).select(
            *snapshot.columns
        )

    def _folder_pattern(self, write_id: str) -> str:
        return "/".join([write_id, *(f"{column}=*" for column in self.partition_by)])

    def _write(
        self,
        base: Snapshot,
        df: DataFrame,
        replacing: Collection[str],
        batch: Batch | None,
    ) -> int:
        if base.holds(batch):
            return 0
        staged = self.stage(df)
        self.publish(base, [staged], replacing, batch)
        return staged.row_count

    def _point_to(
        self, snapshot: Snapshot, unchanged_folders: Sequence[str] = ()
    ) -> None:
        manifest = self.location / "_published" / f"{snapshot.version:010d}.json"
        manifest.create_text(json.dumps(asdict(snapshot), indent=1))
        self.register(snapshot, unchanged_folders)


def new_write_id() -> str:
    """Generate a unique folder name for a write."""
    return f"write_id=w{uuid.uuid4().hex[:16]}"


def _partition_of(folder: str) -> str:
    return folder.partition("/")[2]
