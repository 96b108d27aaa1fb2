"""Fan-out writes to multiple tables, or multiple subsets of one, in a single pass over the input."""

import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from chartlake.sources.scratch import WRITE_OPTIONS
from chartlake.sources.tables import StagedWrite, Table, new_write_id


class Route(NamedTuple):
    """The target table and columns for one output of a fan-out write."""

    table: Table
    columns: Sequence[str]


def stage_split(
    df: DataFrame, route_expr: Column, routes: Mapping[str, Route]
) -> dict[str, StagedWrite]:
    """Stage each row for the route named by ``route_expr``, computing and writing the input once.

    All target tables must be on the same file system. Each must either be partitioned like the
    first table, or be unpartitioned and have none of the first table's partition columns.
    """
    first_table = next(iter(routes.values())).table
    staging_folder = first_table.location / "_splits" / uuid.uuid4().hex
    metrics = Observation()
    output_columns = dict.fromkeys(
        column for _, columns in routes.values() for column in columns
    )
    route_col = F.col("_route")
    is_partitioned = route_col.isin(
        [name for name in routes if routes[name].table.partition_by]
    )
    routed_df = (
        first_table.arranged(df)
        .select(
            *(output_columns | dict.fromkeys(first_table.partition_by)),
            route_expr.alias("_route"),
        )
        .withColumns(
            {
                name: F.when(is_partitioned, F.col(name))
                for name in first_table.partition_by
            }
        )
        .observe(
            metrics, *(F.count_if(route_col == name).alias(name) for name in routes)
        )
    )
    writer = routed_df.write.options(**WRITE_OPTIONS).partitionBy(
        "_route", *first_table.partition_by
    )
    writer.parquet(staging_folder.path)

    dtypes = dict(df.dtypes)
    row_counts = metrics.get
    staged_writes = {}
    for name, (table, columns) in routes.items():
        write_id = new_write_id()
        if row_counts[name]:
            null_partition_glob = "/*" * (
                len(first_table.partition_by) - len(table.partition_by)
            )
            (route_folder,) = staging_folder.glob(f"_route={name}{null_partition_glob}")
            table.location.make_folder()
            (staging_folder / route_folder).move_to(table.location / write_id)
        route_schema = {column: dtypes[column] for column in columns}
        staged_writes[name] = table.staged(write_id, route_schema, row_counts[name])
    return staged_writes
