"""Estimate a DataFrame's input size from file sizes, without triggering a Spark job."""

from pyspark.sql import DataFrame

from chartlake.sources.scratch import materialize

# Spark reads input up to this size in a single task, so skew cannot make a later task any larger.
ONE_TASK_BYTES = 4 * 1024 * 1024


def estimate_input_bytes(rows: DataFrame) -> int:
    """Return the total size of the plan's sources. An unknown size is treated as very large."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        sources.apply(index).stats().sizeInBytes() for index in range(sources.size())
    )


def fits_one_task(rows: DataFrame) -> bool:
    """Return whether the input fits in one task, making it too small to be worth profiling."""
    return estimate_input_bytes(rows) <= ONE_TASK_BYTES


def materialize_if_needed(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame for reuse, unless it is so small that recomputing is cheaper."""
    return rows if fits_one_task(rows) else materialize(rows)
