"""Helpers for reshaping and combining DataFrames."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartlake.schemas import Columns, to_ddl


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, such as parsed JSON, without downstream filters recomputing it.

    Predicate pushdown through a plain projection inlines the projected expression into the filter.
    Spark cannot push the filter below a generator, so the value goes through a one-element explode.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that none of the DataFrames uses, ignoring case."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any column with the same name."""
    temp_name = unique_column_name("fields", df)
    temp_df = df.withColumn(temp_name, struct_col)
    fields = temp_df.schema[temp_name].dataType.names
    return temp_df.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def conform_to_schema(df: DataFrame, columns: Columns) -> DataFrame:
    """Select exactly the given columns in order, filling missing ones with typed nulls."""
    existing_names = set(df.columns)
    exprs = (
        f"`{name}`" if name in existing_names else f"cast(NULL AS {dtype}) AS `{name}`"
        for name, dtype in columns.items()
    )
    return df.selectExpr(*exprs)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_labelled(
    tables: Mapping[str, DataFrame],
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    label_column: str = "resource_type",
) -> DataFrame:
    """Transform tables to a common schema and union them, with the table name as first column."""
    return union_all(
        transform(df).select(F.lit(name).alias(label_column), "*")
        for name, df in tables.items()
    )


def literal_table(
    spark: SparkSession, columns: Columns, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame from literal rows, with a size that is known to the optimizer."""
    schema = StructType.fromDDL(to_ddl(columns))
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
