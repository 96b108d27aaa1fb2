"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.operators.frames import unique_column_name
from chartlake.operators.sizes import fits_one_task
from chartlake.session import shuffle_partition_count

# Keys at or below this row count are never worth splitting.
HOT_KEY_ROWS = 20_000

# Keys are counted in this many hash buckets, which bounds the partial counts each task shuffles.
BUCKETS = 16_384

Plan = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class HotKeys:
    """The hash buckets of ``keys`` that are too large for one task, and the tasks each needs."""

    keys: Sequence[str]
    tasks: Mapping[int, int]

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Detect hot keys by counting rows per hash bucket, reading only the key columns."""
        if fits_one_task(rows):
            return cls(keys, {})
        num_partitions = min(shuffle_partition_count(rows.sparkSession), BUCKETS // 4)
        counts = (
            rows.select(_hash_bucket(keys).alias("bucket")).rollup("bucket").count()
        )

        # The rollup total sorts first, and fewer than ``num_partitions`` buckets can exceed the
        # average partition size.
        top_buckets = dict(
            counts.orderBy(F.desc("count")).limit(num_partitions + 1).collect()
        )
        rows_per_task = max(HOT_KEY_ROWS, top_buckets.pop(None, 0) / num_partitions)
        tasks_by_bucket = {
            bucket: math.ceil(size / rows_per_task)
            for bucket, size in top_buckets.items()
        }
        return cls(
            keys,
            {bucket: tasks for bucket, tasks in tasks_by_bucket.items() if tasks > 1},
        )

    def __bool__(self) -> bool:
        return bool(self.tasks)

    def split(self, rows: DataFrame, ordinary: Plan, hot: Plan) -> DataFrame:
        """Apply ``hot`` to hot-key rows and the cheaper ``ordinary`` to the rest, then union."""
        if not self:
            return ordinary(rows)
        is_hot = _hash_bucket(self.keys).isin(*self.tasks)
        return ordinary(rows.filter(~is_hot)).unionByName(hot(rows.filter(is_hot)))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Inner- or left-join potentially skewed ``rows`` to a lookup with few rows per key.

    Hot-key rows are salted across tasks and the matching lookup rows are replicated per salt.
    Pass ``hot`` if it is cheaper to detect hot keys on another DataFrame with the same skew. By
    default the salt uses all hashable columns, which prevents column pruning; use ``spread_by``
    to name a subset that still distinguishes rows.
    """
    hot = HotKeys.of(rows, keys) if hot is None else hot
    if not hot:
        return rows.join(lookup, list(keys), how)

    bucket_col, count_col, salt_col = (
        unique_column_name(stem, rows, lookup) for stem in ("bucket", "salts", "salt")
    )
    # Salts hash to arbitrary partitions, so several per task are needed to balance the load.
    values_sql = ", ".join(
        f"({bucket}, {4 * tasks})" for bucket, tasks in hot.tasks.items()
    )
    salts_per_bucket = rows.sparkSession.sql(f"VALUES {values_sql}").toDF(
        bucket_col, count_col
    )
    salt_count = F.coalesce(count_col, F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        bucketed = df.withColumn(bucket_col, _hash_bucket(keys))
        with_salt_count = bucketed.join(
            F.broadcast(salts_per_bucket), bucket_col, "left"
        )
        return with_salt_count.withColumn(salt_col, salt).drop(bucket_col, count_col)

    # Row content and input partition ID are stable across retries and spread even duplicate rows.
    hashable_columns = [
        f"`{name}`"
        for name, dtype in rows.dtypes
        if not re.search("map<|variant", dtype)
    ]
    salt_inputs = spread_by or hashable_columns
    salted_rows = add_salt(
        rows, F.pmod(F.hash(F.spark_partition_id(), *salt_inputs), salt_count)
    )
    replicated_lookup = add_salt(
        lookup, F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted_rows.join(replicated_lookup, [*keys, salt_col], how).drop(salt_col)


def _hash_bucket(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("int")
