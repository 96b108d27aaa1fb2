"""Insert, merge and count operations that address lakehouse tables by catalog name only."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.lakehouse import Lakehouse, SilverTable
from chartlake.silver.merge import MergeStats, merge


class TableCounts(NamedTuple):
    object_type: str
    row_count: int
    current_rows: int | None


def insert_by_name(lake: Lakehouse, name: str, rows: DataFrame) -> None:
    """Append rows with a SQL INSERT, matching columns by name."""
    lake.spark.sql(
        f"INSERT INTO {lake.sql_name(name)} BY NAME SELECT * FROM {{rows}}", rows=rows
    )


def merge_by_name(
    lake: Lakehouse, source: str, target: str, effective_date: date
) -> MergeStats:
    """Merge all rows of a table or view in the schema into one of its silver tables."""
    return merge(
        _silver_tables(lake)[target],
        lake.spark.table(lake.sql_name(source)),
        effective_date,
    )


def count_by_name(lake: Lakehouse, name: str) -> TableCounts:
    """Return a catalog object's type, row count and, for silver tables, current row count."""
    qualified_name = lake.sql_name(name)
    silver_table = _silver_tables(lake).get(name)
    is_view = lake.spark.catalog.getTable(qualified_name).tableType == "VIEW"
    current_count = (
        F.count_if(silver_table.spec.columns.is_current)
        if silver_table
        else F.lit(None)
    )
    counts = lake.spark.table(qualified_name).agg(F.count("*"), current_count).first()
    return TableCounts("view" if is_view else "table", *counts)


def _silver_tables(lake: Lakehouse) -> dict[str, SilverTable]:
    return {f"silver_{name}": lake.silver(name) for name in lake.config.silver}
