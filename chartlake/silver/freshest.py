"""Merge by the server's last-updated timestamp so that stale records never overwrite newer data."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.bronze.selection import with_meta
from chartlake.lakehouse import SilverTable
from chartlake.operators import scd2
from chartlake.operators.latest import latest
from chartlake.operators.membership import semi_join_keys
from chartlake.silver.merge import merge
from chartlake.sources.scratch import materialize
from chartlake.versions import latest_loads, load_order


def merge_by_last_updated(
    table: SilverTable, loads: DataFrame, day: date, history: DataFrame | None = None
) -> DataFrame:
    """Run ``merge`` on the most recently updated source row for each id and return those rows.

    If the table's current row was updated later, it is retained and ``outcome`` is "stale".
    ``stale_copy_skipped`` flags ids for which a regular merge would have selected an older row.
    """
    spec, snapshot = table.spec, table.snapshot()
    loads_with_meta = with_meta(loads.filter("id IS NOT NULL"))
    source = latest(loads_with_meta, ["id"], ["last_updated", *load_order(loads)])
    last_ingested = latest_loads(loads_with_meta, "last_updated").toDF(
        "id", "_landed_update"
    )

    columns = snapshot.columns or dict(loads.dtypes) | spec.columns.types
    target = (
        table.scan(columns, table.current_folders(snapshot))
        if history is None
        else history
    )
    current = target.filter(spec.columns.is_current)
    matched = semi_join_keys(
        current.select("id", "raw_json"), loads.select("id").distinct()
    )
    target_timestamps = (
        with_meta(matched)
        .groupBy("id")
        .agg(F.max("last_updated").alias("_stored_update"))
    )

    is_stale = F.col("_stored_update") > F.col("last_updated")
    classified = materialize(
        scd2.classify_changes(source, current, spec)
        .join(target_timestamps, "id", "left")
        .join(last_ingested, "id")
        .select(
            *source.columns,
            F.when(is_stale, "stale").otherwise(F.col("change_type")).alias("outcome"),
            F.expr("(_landed_update < last_updated) IS TRUE").alias(
                "stale_copy_skipped"
            ),
        )
    )
    accepted = classified.filter("outcome IN ('new', 'changed')").select(*loads.columns)
    merge(table, accepted.union(loads.filter("id IS NULL")), day, history)
    return classified
