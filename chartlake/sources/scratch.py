"""Materialize intermediate results in the cluster's shared checkpoint folder.

A materialized result survives executor loss, truncates the lineage and gives the optimizer
accurate size statistics. Each one gets a new, randomly named folder, and only those folders are
ever deleted.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from chartlake.session import with_defaults
from chartlake.sources.location import Location

# Skip Spark's _SUCCESS marker file, since nothing here reads it.
WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def create_scratch_folder(spark: SparkSession) -> Location:
    """Create an empty folder that is shared by all executors and deleted on application exit."""
    folder = (
        Location(spark, _shared_root(spark)) / f"chartlake-{uuid.uuid4().hex}"
    ).qualified()
    folder.make_folder()
    folder.file_system.deleteOnExit(folder.hadoop_path)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and store it until the application exits."""
    return _write_and_read(rows, create_scratch_folder(rows.sparkSession))


def materialize_with_shuffle_cleanup(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and have Spark delete its shuffle files immediately."""
    with with_defaults(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        return materialize(rows)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Compute a DataFrame once and store it until the ``with`` block exits."""
    folder = create_scratch_folder(rows.sparkSession)
    try:
        yield _write_and_read(rows, folder)
    finally:
        _remove_scratch_folder(folder)


def iterate_until(
    rows: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    is_done: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply ``step`` until ``is_done``, materializing each result and deleting the previous one."""
    folder = create_scratch_folder(rows.sparkSession)
    rows = _write_and_read(rows, folder)
    while not is_done(rows):
        previous_folder = folder
        folder = create_scratch_folder(rows.sparkSession)
        rows = _write_and_read(step(rows), folder)
        _remove_scratch_folder(previous_folder)
    return rows


def _remove_scratch_folder(scratch_folder: Location) -> None:
    scratch_folder.file_system.delete(scratch_folder.hadoop_path, True)
    scratch_folder.file_system.cancelDeleteOnExit(scratch_folder.hadoop_path)


def _write_and_read(rows: DataFrame, folder: Location) -> DataFrame:
    rows.write.options(**WRITE_OPTIONS).mode("append").parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def _shared_root(spark: SparkSession) -> str:
    """``spark.checkpoint.dir``. Only a single-machine session may fall back on a local folder."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="chartlake-"))
    return sc.getCheckpointDir()
