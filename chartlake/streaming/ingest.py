"""Streaming ingestion into the bronze and silver layers."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chartlake.bronze.load import WriteMode, load_pages
from chartlake.bronze.selection import with_meta
from chartlake.lakehouse import Lakehouse
from chartlake.session import map_concurrently
from chartlake.silver.replay import restate
from chartlake.sources.tables import Batch, Table
from chartlake.streaming.runner import start_batches


def start_bronze(
    lake: Lakehouse, landed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append the resources of each landed page to their bronze table, exactly once."""

    def process_batch(pages_df: DataFrame, batch: Batch) -> None:
        load_pages(lake, pages_df, mode=WriteMode.APPEND, batch=batch)

    return start_batches(landed, process_batch, lake.stream_checkpoint("bronze"), every)


def start_silver(
    lake: Lakehouse, landed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Keep the bronze and silver tables up to date from landed pages.

    Each batch is appended to bronze, and the version history of its ids is then rebuilt from
    bronze, so late-arriving pages are ordered correctly in the history.
    """

    def process_batch(pages_df: DataFrame, batch: Batch) -> None:
        def restate_history(resource: str) -> None:
            bronze = lake.bronze(resource)
            silver = lake.silver(resource)
            if not silver.snapshot().holds(batch):
                restate(silver, bronze.read(), bronze.read_batch(batch), batch)

        map_concurrently(
            lake.spark,
            restate_history,
            load_pages(lake, pages_df, mode=WriteMode.APPEND, batch=batch),
        )

    return start_batches(landed, process_batch, lake.stream_checkpoint("silver"), every)


def start_first_seen(
    table: Table, loads: DataFrame, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate records by id and server version, and append them to a table.

    Duplicates can arrive years apart, so there is no watermark. The state store keeps two short
    keys per version on disk, and a batch looks up only its own keys.
    """

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        # A replayed batch must still be computed, or Spark does not commit the streaming state.
        table.publish(table.snapshot(), [table.stage(batch_df)], batch=batch)

    deduplicated_df = with_meta(loads.filter("id IS NOT NULL")).dropDuplicates(
        ["id", "version_id"]
    )
    return start_batches(
        deduplicated_df, process_batch, checkpoint, every, large_state=True
    )
