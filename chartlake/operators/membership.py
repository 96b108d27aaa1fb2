"""Key lookups that scan a wide table once and shuffle it only for large key sets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.operators.sizes import fits_one_task
from chartlake.operators.skew import salted_join

# A key set is broadcast only if its measured size is within this limit.
BROADCAST_BYTES = 64 * 1024 * 1024

_BYTES_PER_ENTRY = 64


def estimate_key_bytes(keys: Sequence[str], condition: Column | None = None) -> Column:
    """Build an aggregate estimating the broadcast size of keys in rows matching ``condition``."""
    key_string = F.concat_ws("", *(F.col(key).cast("string") for key in keys))
    size = F.octet_length(key_string) + _BYTES_PER_ENTRY * len(keys)
    return F.coalesce(
        F.sum(size if condition is None else F.when(condition, size)), F.lit(0)
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], size: int | None = None
) -> DataFrame:
    """Left join a wide table to a narrow lookup table with far fewer keys and one row per key.

    Uses a broadcast join if the lookup is small enough, and a salted join otherwise. ``size`` is
    the lookup's ``estimate_key_bytes`` result, if known.
    """
    keys = list(keys)
    if size is None:
        if fits_one_task(rows):
            return rows.join(lookup, keys, "left")
        (size,) = lookup.agg(estimate_key_bytes(keys)).first()
    if size <= BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), keys, "left")
    return salted_join(rows, lookup, keys, "left")


def flag_keys(
    rows: DataFrame, keys_df: DataFrame, flag: str, size: int | None = None
) -> DataFrame:
    """Add a boolean column marking rows whose key is among the distinct keys in ``keys_df``."""
    joined = join_lookup(
        rows, keys_df.withColumn(flag, F.lit(True)), keys_df.columns, size
    )
    return joined.select(*rows.columns, F.isnotnull(flag).alias(flag))


def semi_join_keys(
    rows: DataFrame, keys_df: DataFrame, size: int | None = None
) -> DataFrame:
    """Return the rows whose key is among the distinct keys in ``keys_df``."""
    return flag_keys(rows, keys_df, "_wanted", size).filter("_wanted").drop("_wanted")


def anti_join_keys(
    rows: DataFrame, keys_df: DataFrame, size: int | None = None
) -> DataFrame:
    """Return the rows whose key is not among the distinct keys in ``keys_df``."""
    return (
        flag_keys(rows, keys_df, "_unwanted", size)
        .filter("NOT _unwanted")
        .drop("_unwanted")
    )
