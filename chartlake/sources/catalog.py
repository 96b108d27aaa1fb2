"""Spark catalog helpers that expose the stored tables to SQL users."""

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from chartlake.schemas import Columns, to_ddl
from chartlake.sources.location import Location


def create_schema(name: str, location: Location) -> None:
    location.spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {_sql_literal(location.path)}"
    )


def drop(spark: SparkSession, name: str) -> None:
    """Drop the named table or view if it exists."""
    if spark.catalog.tableExists(name):
        is_view = spark.catalog.getTable(name).tableType == "VIEW"
        spark.sql(f"DROP {'VIEW' if is_view else 'TABLE'} {name}")


def table_names(spark: SparkSession, schema: str) -> list[str]:
    """Return the unqualified names of the tables and views in a schema."""
    tables = spark.sql(f"SHOW TABLES IN {schema}").collect()
    return sorted(row.tableName for row in tables if not row.isTemporary)


def register_external_table(name: str, location: Location, columns: Columns) -> None:
    """Register Parquet data as an external table. Dropping the table keeps the data."""
    drop(location.spark, name)
    _create_table(name, location.qualified(), columns)


def set_table_location(
    name: str, location: Location, columns: Columns, partition_col: str | None = None
) -> None:
    """Create or update an external table so that it points to a folder or glob pattern.

    ``partition_col`` is the partition column, if any. An existing external table with the same
    schema is repointed atomically.
    """
    spark = location.spark
    if spark.catalog.tableExists(name):
        table_type = spark.catalog.getTable(name).tableType
        if table_type == "MANAGED":
            raise ValueError(f"{name} is another table with data of its own")
        if table_type == "EXTERNAL" and dict(spark.table(name).dtypes) == columns:
            spark.sql(f"ALTER TABLE {name} SET LOCATION {_sql_literal(location.path)}")
            return
        drop(spark, name)
    _create_table(name, location, columns, partition_col)


def sync_partitions(
    spark: SparkSession,
    name: str,
    paths: Mapping[str, str],
    unchanged_paths: Sequence[str],
) -> None:
    """Add, drop and repoint a table's ``column=value`` partitions to match ``paths``.

    Partitions already registered at ``unchanged_paths`` are not updated.
    """
    existing = {
        partition for (partition,) in spark.sql(f"SHOW PARTITIONS {name}").collect()
    }
    add_clauses = [
        f"{_partition_spec(p)} LOCATION {_sql_literal(paths[p])}"
        for p in paths.keys() - existing
    ]
    if add_clauses:
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(add_clauses)}")
    for partition in existing:
        if partition not in paths:
            spark.sql(f"ALTER TABLE {name} DROP {_partition_spec(partition)}")
        elif paths[partition] not in unchanged_paths:
            path = _sql_literal(paths[partition])
            spark.sql(
                f"ALTER TABLE {name} {_partition_spec(partition)} SET LOCATION {path}"
            )


def _create_table(
    name: str, location: Location, columns: Columns, partition_col: str | None = None
) -> None:
    partition_clause = f"PARTITIONED BY ({partition_col})" if partition_col else ""
    path = _sql_literal(location.path)
    definition = f"({to_ddl(columns)}) USING parquet {partition_clause} LOCATION {path}"
    location.spark.sql(f"CREATE TABLE {name} {definition}")


def _partition_spec(partition: str) -> str:
    column, _, value = partition.partition("=")
    return f"PARTITION ({column} = {_sql_literal(value)})"


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
