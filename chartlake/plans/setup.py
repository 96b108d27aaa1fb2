"""Create, reset, list and compact lakehouse tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.lakehouse import LAYERS, Lakehouse
from chartlake.operators.frames import literal_table, union_labelled
from chartlake.schemas import RESOURCE_TYPES, RUN_LOG_SCHEMA, Columns, bronze_columns
from chartlake.session import map_concurrently
from chartlake.sources import catalog
from chartlake.sources.tables import Table

_BRONZE_SCHEMAS = {resource: bronze_columns(resource) for resource in RESOURCE_TYPES}
_COLUMN_LISTING_SCHEMA = {
    "table_name": "string",
    "column_name": "string",
    "data_type": "string",
}


def ensure_tables(lake: Lakehouse) -> None:
    """Create any missing folders and tables, and register all tables in the catalog."""
    table_schemas = _declared_tables(lake, _BRONZE_SCHEMAS, RUN_LOG_SCHEMA)

    def ensure_table(table: Table) -> None:
        if table.exists():
            table.ensure_name()
        else:
            table.create(table_schemas[table])

    _create_layer_folders(lake)
    map_concurrently(lake.spark, ensure_table, table_schemas)


def reset_tables(
    lake: Lakehouse,
    bronze_schemas: Mapping[str, Columns] = _BRONZE_SCHEMAS,
    run_log_schema: Columns = RUN_LOG_SCHEMA,
) -> None:
    """Drop the bronze, silver and run log tables and recreate them empty with the given schemas.

    Their auxiliary tables and the stage log are also truncated, since they describe dropped data.
    Raw pages are retained so the tables can be rebuilt, and no data files are deleted.
    """
    table_schemas = _declared_tables(lake, bronze_schemas, run_log_schema)
    for table in _auxiliary_tables(lake):
        if columns := table.snapshot().columns:
            table_schemas[table] = columns

    def reset_table(table: Table) -> None:
        if table.sql_name:
            catalog.drop(lake.spark, table.sql_name)
        table.create(table_schemas[table])

    _create_layer_folders(lake)
    map_concurrently(lake.spark, reset_table, table_schemas)


def table_names(lake: Lakehouse) -> list[str]:
    """List the tables in the catalog schema that belong to this lakehouse."""
    declared_names = {
        table.sql_name
        for table in _declared_tables(lake, _BRONZE_SCHEMAS, RUN_LOG_SCHEMA)
    }
    catalog_names = catalog.table_names(lake.spark, lake.config.schema)
    return [
        name
        for name in catalog_names
        if lake.sql_name(name).lower() in map(str.lower, declared_names)
    ]


def describe_tables(lake: Lakehouse) -> DataFrame:
    """Return the columns and row count of each lakehouse table registered in the catalog."""
    tables = {name: lake.spark.table(lake.sql_name(name)) for name in table_names(lake)}
    columns = [
        (name, *column) for name, rows in tables.items() for column in rows.dtypes
    ]
    counts = (
        union_labelled(tables, lambda rows: rows.select(), "table_name")
        .groupBy("table_name")
        .agg(F.count("*").alias("row_count"))
    )
    return (
        literal_table(lake.spark, _COLUMN_LISTING_SCHEMA, columns)
        .join(counts, "table_name", "left")
        .fillna(0)
    )


def compact_tables(lake: Lakehouse) -> int:
    """Compact small files from daily merges and streams. Returns the number of rows rewritten."""
    return sum(map_concurrently(lake.spark, Table.compact, _all_tables(lake)).values())


def find_orphaned_folders(lake: Lakehouse) -> list[str]:
    """List the data folders no longer referenced by any table, for storage-level cleanup."""
    return [folder for table in _all_tables(lake) for folder in table.leftovers()]


def _all_tables(lake: Lakehouse) -> list[Table]:
    return [
        lake.raw_pages,
        *_declared_tables(lake, _BRONZE_SCHEMAS, RUN_LOG_SCHEMA),
        *_auxiliary_tables(lake),
    ]


def _create_layer_folders(lake: Lakehouse) -> None:
    for layer in LAYERS:
        lake.folder(layer).make_folder()


def _declared_tables(
    lake: Lakehouse, bronze_schemas: Mapping[str, Columns], run_log_schema: Columns
) -> dict[Table, Columns]:
    table_schemas = {lake.run_log: run_log_schema}
    for resource in lake.config.resources:
        silver_table = lake.silver(resource)
        scd_columns = (
            silver_table.spec.columns.types if silver_table.spec.versioned else {}
        )
        table_schemas[lake.bronze(resource)] = bronze_schemas[resource]
        table_schemas[silver_table] = bronze_schemas[resource] | scd_columns
    return table_schemas


def _auxiliary_tables(lake: Lakehouse) -> list[Table]:
    resources = lake.config.resources
    return [
        lake.stage_log,
        *(lake.bronze(resource).quarantine for resource in resources),
        *(lake.silver(resource).rejects for resource in resources),
        *(lake.silver(resource).feed for resource in resources),
    ]
