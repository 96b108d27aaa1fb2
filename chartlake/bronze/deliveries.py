"""Incremental bronze loads for sites that deliver their runs independently and late."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.bronze.load import WriteMode, load_pages
from chartlake.lakehouse import Lakehouse
from chartlake.operators.membership import semi_join_keys
from chartlake.operators.sequences import SequenceSpec
from chartlake.raw.fetches import RUN_KEYS
from chartlake.raw.ingestion import land_responses
from chartlake.sources.scratch import materialize
from chartlake.sources.tables import Batch, Table

_DELIVERY_LOG_SCHEMA = {"file_path": "string", "delivery_number": "int"}


def load_delivery(lake: Lakehouse, responses: DataFrame, delivery_number: int) -> None:
    """Land a delivery's pages and load them into bronze, skipping deliveries already loaded.

    Each page replaces only the rows with the same file path. Delivery numbers must increase.
    """
    batch = Batch("delivery", delivery_number)
    delivery_log = _get_delivery_log(lake)
    if delivery_log.snapshot().holds(batch):
        return
    pages = semi_join_keys(
        land_responses(lake, responses, batch), responses.select(*RUN_KEYS).distinct()
    )
    load_pages(lake, pages, mode=WriteMode.REPLACE_PAGES, batch=batch)
    delivery_log.append(
        pages.select("file_path", F.lit(delivery_number).alias("delivery_number")),
        batch,
    )


def load_deliveries_in_order(lake: Lakehouse, responses: DataFrame) -> None:
    """Load the first run of every site as delivery 1, the second as delivery 2, and so on."""
    run_sequence = SequenceSpec(["site_id"], ["run_id"], number="turn")
    runs = materialize(run_sequence.over(responses.select(*RUN_KEYS).distinct()))
    (delivery_count,) = runs.agg(F.zeroifnull(F.max("turn"))).first()
    for delivery_number in range(1, delivery_count + 1):
        delivery_runs = runs.filter(F.col("turn") == delivery_number).select(*RUN_KEYS)
        load_delivery(lake, semi_join_keys(responses, delivery_runs), delivery_number)


def read_delivered_pages(lake: Lakehouse) -> DataFrame:
    """Return the latest ``delivery_number`` for each ``file_path``."""
    delivery_log = _get_delivery_log(lake)
    pages_by_path = delivery_log.scan(
        _DELIVERY_LOG_SCHEMA, delivery_log.snapshot().folders
    ).groupBy("file_path")
    return pages_by_path.agg(F.max("delivery_number").alias("delivery_number"))


def _get_delivery_log(lake: Lakehouse) -> Table:
    return Table(lake.folder("checkpoints") / "deliveries")
