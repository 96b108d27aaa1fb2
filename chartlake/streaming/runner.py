"""Write micro-batches to tables exactly once, and replay stored files as a stream."""

import math
from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartlake.schemas import Columns, to_ddl
from chartlake.session import with_defaults
from chartlake.sources.location import Location
from chartlake.sources.page_files import files_as_pages
from chartlake.sources.scratch import create_scratch_folder
from chartlake.sources.tables import Batch

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_DATA_FILE_GLOB = "[!._]*.parquet"

# By default Spark ignores files a week older than the newest one. Effectively disable that limit.
_MAX_FILE_AGE = "36500d"

# Default maximum input size of a micro-batch.
BATCH_BYTES = 100 * 1024**3

# Input bytes per state store partition in a replay, unless the session sets shuffle partitions.
STORE_BYTES = 1024**3

# Keep state on disk, so that a batch reads and uploads only the entries it touches.
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A query copies the session config on startup, so queries must start one at a time.
_QUERY_START_LOCK = Lock()


def read_parquet_stream(
    inbox: Location, columns: Columns, **options: str | int
) -> DataFrame:
    """Read the Parquet files arriving in a directory as a stream.

    ``options`` are passed to Spark's file source; ``maxBytesPerTrigger`` limits the batch size.
    """
    reader = inbox.spark.readStream.schema(to_ddl(columns)).options(
        maxFileAge=_MAX_FILE_AGE, **options
    )
    return reader.parquet(inbox.path)


def read_page_stream(root: Location, **options: str | int) -> DataFrame:
    """Read the JSON files arriving in ``<site>/raw/<type>/<day>/`` as a stream of landed pages.

    Spark processes each path once and skips empty and hidden files. It also lists the whole
    directory tree for every batch, so use an inbox instead beyond a few million files.
    """
    reader = root.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    files_df = reader.options(maxFileAge=_MAX_FILE_AGE, **options).load(
        f"{root.path}/*/raw/*/*/*.json"
    )
    return files_as_pages(
        files_df.withColumn("path", F.substring_index("path", "/", -5))
    )


def start_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, Batch], object],
    checkpoint: str,
    every: str | None = None,
    output_mode: str = "append",
    large_state: bool = False,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``handle`` with an idempotency key.

    After a restart, Spark redelivers the unfinished batch with the same batch id. The key includes
    the query id, which is stored in the checkpoint, so a new checkpoint starts a new sequence.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handle(batch_df, Batch(f"stream {query_id}", batch_id))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _QUERY_START_LOCK, with_defaults(
        stream.sparkSession, _ROCKSDB_SETTINGS if large_state else {}
    ):
        return writer.start(checkpointLocation=checkpoint)


def replay_as_stream(
    source: Location,
    columns: Columns,
    start: Callable[[DataFrame], StreamingQuery],
    batches: int = 3,
) -> None:
    """Replay a stored Parquet dataset through a streaming job, for example for a backfill.

    The job first runs on a single file and stops, so that a faulty job fails fast and cheaply. It
    then resumes from its checkpoint and processes the other files in the remaining ``batches``, or
    in more if a batch would exceed ``BATCH_BYTES``.
    """
    if source.count(_DATA_FILE_GLOB) < batches:
        source = _split_into_files(source, columns, batches)
    total_bytes = source.size()
    trial_options = {"pathGlobFilter": source.last(_DATA_FILE_GLOB).name}
    if total_bytes > BATCH_BYTES:
        rate_limit_options = {"maxBytesPerTrigger": BATCH_BYTES}
    else:
        files_per_batch = math.ceil((source.count(_DATA_FILE_GLOB) - 1) / (batches - 1))
        rate_limit_options = {"maxFilesPerTrigger": max(1, files_per_batch)}
    num_partitions = max(
        source.spark.sparkContext.defaultParallelism,
        math.ceil(total_bytes / STORE_BYTES),
    )
    with with_defaults(
        source.spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
    ):
        for options in (trial_options, rate_limit_options):
            start(read_parquet_stream(source, columns, **options)).awaitTermination()


def _split_into_files(source: Location, columns: Columns, num_files: int) -> Location:
    """Copy the data into smaller files, since a file cannot be split across micro-batches."""
    df = source.spark.read.schema(to_ddl(columns)).parquet(source.path)
    target = create_scratch_folder(source.spark) / "inbox"
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / num_files)).parquet(
        target.path
    )
    return target
