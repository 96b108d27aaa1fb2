"""Hash functions for comparing rows without shuffling wide values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def digest(*columns: str) -> Column:
    """Return a 64-bit row hash. Spark's hash skips nulls, so null flags are hashed as well."""
    return F.xxhash64(*columns, *map(F.isnull, columns))


def wide_digest(column: str) -> tuple[Column, Column]:
    """Return a 128-bit hash as two columns, enough for distinct counts over billions of values."""
    return F.xxhash64(column), F.xxhash64(F.lit(1), column)
