"""Distributed reads and writes of the raw landing zone, which stores one file per page.

Spark's file sources hold the full listing on the driver and skip empty files and names that
start with ``_`` or ``.``. A landing zone can hold billions of files, and an empty page is an
error that must be surfaced. Tasks therefore list the tree level by level using Arrow's file
systems; ``root`` must be a path or URI that Arrow can open on every executor. The task functions
are nested so that they are pickled by value and the executors do not need this package.
"""

import math
import posixpath
import re

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chartlake.operators.frames import conform_to_schema
from chartlake.schemas import LANDED_PAGES_SCHEMA
from chartlake.session import shuffle_partition_count
from chartlake.sources.scratch import materialize

# Target input size per task, and the estimated cost of opening a file, expressed in bytes read.
TASK_BYTES = 128 * 1024 * 1024
_FILE_OPEN_COST_BYTES = 256 * 1024

_BATCH_BYTES = 8 * 1024 * 1024


def write_page_files(pages_df: DataFrame, root: str) -> int:
    """Write each ``content`` as UTF-8 to its ``file_path`` under ``root``. Return the file count.

    Paths that do not resolve to a file under ``root`` are skipped. Task retries are idempotent.
    """
    file_system, base_path = _open(root)

    def write_partition(batches):
        file_count = 0
        for batch in batches:
            for page in batch.to_pylist():
                path = posixpath.normpath(page["file_path"])
                is_outside_root = path.split("/")[0] in ("", ".", "..")
                if is_outside_root or page["file_path"].endswith("/") or "\0" in path:
                    continue
                file_system.create_dir(posixpath.dirname(f"{base_path}/{path}"))
                with file_system.open_output_stream(
                    f"{base_path}/{path}", compression=None
                ) as file:
                    file.write(page["content"].encode("utf-8"))
                file_count += 1
        yield pa.record_batch({"written": [file_count]})

    counts_df = pages_df.select("file_path", "content").mapInArrow(
        write_partition, "written bigint"
    )
    (total,) = counts_df.agg(F.sum("written")).first()
    return total or 0


def read_page_files(spark: SparkSession, root: str) -> DataFrame:
    """Read each JSON file in ``<root>/<site>/raw/<type>/<day>/`` as one landed page row.

    The listing is repartitioned after each level according to its estimated read cost, so that a
    large site or day is not skewed into a single task.
    """
    file_system, base_path = _open(root)

    def list_children(folder, file_type):
        listing = file_system.get_file_info(
            fs.FileSelector(posixpath.join(base_path, folder))
        )
        matches = (info for info in listing if info.type == file_type)
        return {
            posixpath.join(folder, info.base_name): info.size or 0 for info in matches
        }

    def list_sites(root_folder):
        return list_children(root_folder, fs.FileType.Directory)

    def list_days(site):
        if (
            file_system.get_file_info(f"{base_path}/{site}/raw").type
            != fs.FileType.Directory
        ):
            return {}
        type_folders = list_children(f"{site}/raw", fs.FileType.Directory)
        return {
            day: 0
            for folder in type_folders
            for day in list_children(folder, fs.FileType.Directory)
        }

    def list_pages(day):
        files = list_children(day, fs.FileType.File)
        return {path: size for path, size in files.items() if path.endswith(".json")}

    def list_next_level(folders_df: DataFrame, list_fn) -> DataFrame:
        def list_partition(batches):
            schema = pa.schema({"path": pa.string(), "size": pa.int64()})
            for batch in batches:
                for sizes in map(list_fn, batch["path"].to_pylist()):
                    yield pa.record_batch(
                        [list(sizes), list(sizes.values())], schema=schema
                    )

        metrics = Observation()
        listing_df = folders_df.mapInArrow(list_partition, "path string, size bigint")
        read_cost = F.zeroifnull(F.sum(F.col("size") + _FILE_OPEN_COST_BYTES)).alias(
            "bytes"
        )
        listing_df = materialize(listing_df.observe(metrics, read_cost))
        min_partitions = min(
            shuffle_partition_count(spark), 1 + metrics.get["bytes"] // _BATCH_BYTES
        )
        return listing_df.repartition(
            max(min_partitions, math.ceil(metrics.get["bytes"] / TASK_BYTES)), "path"
        )

    def read_partition(batches):
        contents, buffered_bytes = {}, 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with file_system.open_input_stream(
                f"{base_path}/{path}", compression=None
            ) as file:
                contents[path] = file.read()
            buffered_bytes += len(path) + len(contents[path])
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.record_batch(
                    {"path": list(contents), "content": list(contents.values())}
                )
                contents, buffered_bytes = {}, 0
        if contents:
            yield pa.record_batch(
                {"path": list(contents), "content": list(contents.values())}
            )

    paths_df = spark.range(1, numPartitions=1).select(F.lit("").alias("path"))
    for list_level in (list_sites, list_days, list_pages):
        paths_df = list_next_level(paths_df, list_level)
    return files_as_pages(
        paths_df.mapInArrow(read_partition, "path string, content binary")
    )


def files_as_pages(files_df: DataFrame) -> DataFrame:
    """Map relative ``path`` and binary ``content`` to landed pages with null URL and fetch time."""
    decoded_df = files_df.select(
        "path", F.make_valid_utf8(F.col("content").cast("string"))
    )
    return conform_to_schema(
        decoded_df.toDF("file_path", "content"), LANDED_PAGES_SCHEMA
    )


def _open(root: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and base path, mapping Hadoop's ``s3a`` scheme to ``s3``."""
    root = re.sub(r"^s3a:", "s3:", str(root))
    file_system, base_path = fs.FileSystem.from_uri(re.sub(r"^file:(//)?", "", root))
    return file_system, base_path.rstrip("/")
