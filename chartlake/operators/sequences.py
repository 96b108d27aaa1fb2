"""Skew-safe window functions: row numbers, running totals and lag/lead over large groups."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from chartlake.operators.frames import literal_table
from chartlake.operators.sizes import ONE_TASK_BYTES, estimate_input_bytes
from chartlake.operators.skew import HotKeys
from chartlake.session import shuffle_partition_count
from chartlake.sources.scratch import materialize


@dataclass(frozen=True)
class SequenceSpec:
    """Window columns to compute, partitioned by ``keys`` and sorted by ``order`` ascending.

    ``number`` and ``size`` name the output columns for the 1-based row number and the group's row
    count. Each mapping goes from an output column name to a source column name:

    * ``totals``: the running total, including the current row;
    * ``before`` and ``after``: the nearest non-null value in a preceding or following row.

    The order of tied rows is nondeterministic.
    """

    keys: Sequence[str]
    order: Sequence[str]
    number: str | None = None
    size: str | None = None
    totals: Mapping[str, str] = field(default_factory=dict)
    before: Mapping[str, str] = field(default_factory=dict)
    after: Mapping[str, str] = field(default_factory=dict)

    def over(self, rows: DataFrame, hot: HotKeys | None = None) -> DataFrame:
        """Add the columns, using range partitioning for hot keys and a plain window for the rest.

        Pass ``hot`` if it is cheaper to detect hot keys on the source table of ``rows``.
        """
        hot = HotKeys.of(rows, self.keys) if hot is None else hot
        return hot.split(rows, self.in_windows, self.in_slices)

    def in_windows(self, rows: DataFrame) -> DataFrame:
        """Add the columns with a plain window. Each group must fit in a single task."""
        return self._in_windows(rows, self.keys)

    def in_slices(self, rows: DataFrame, few_groups: bool = False) -> DataFrame:
        """Compute the columns per range partition (slice), then carry values across boundaries.

        The slices are materialized because range boundaries are sampled and would differ between
        reads. Including the input partition ID lets a boundary fall between identical rows.

        Set ``few_groups`` only for a small number of groups with string or numeric keys. A spec
        that only counts rows then collects the counts during the write, saving a second scan.
        """
        range_partitioned = rows.withColumn(
            "_slice", F.spark_partition_id()
        ).repartitionByRange(*self.keys, *self.order, "_slice")
        sliced = range_partitioned.withColumn("_slice", F.spark_partition_id())
        if few_groups and not (self.totals or self.before or self.after):
            windowed, slice_stats = self._walk_then_write(sliced)
        else:
            windowed, slice_stats = self._write_then_walk(sliced)
        join_key = F.struct(*self.keys, "_slice")
        carryover = self._carried(slice_stats).select(
            join_key.alias("_piece"), "_carried"
        )

        adjusted_columns = {
            name: F.col(name) + F.coalesce(f"_carried.{name}", F.lit(0))
            for name in filter(None, (self.number, self.size, *self.totals))
        }
        for name in (*self.before, *self.after):
            adjusted_columns[name] = F.coalesce(name, f"_carried.{name}")
        joined = windowed.withColumn("_piece", join_key).join(
            F.broadcast(carryover), "_piece", "left"
        )
        return joined.withColumns(adjusted_columns).drop("_piece", "_slice", "_carried")

    def _write_then_walk(self, sliced: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Materialize the slices, then return the windowed rows and stats per group and slice."""
        observation = Observation()
        slice_keys = [*self.keys, "_slice"]
        materialized = materialize(
            sliced.observe(observation, F.zeroifnull(F.max("_slice")).alias("last"))
        )
        repartitioned = materialized.repartitionById(
            observation.get["last"] + 1, "_slice"
        )

        sort_key = F.struct(*self.order)
        aggregates = [F.sum(column).alias(name) for name, column in self.totals.items()]
        for agg_fn, mapping in ((F.max_by, self.before), (F.min_by, self.after)):
            for name, column in mapping.items():
                aggregates.append(
                    agg_fn(column, F.when(F.isnotnull(column), sort_key)).alias(name)
                )
        slice_stats = materialized.groupBy(*slice_keys).agg(
            F.count("*").alias("_rows"), *aggregates
        )
        return self._in_windows(repartitioned, slice_keys), slice_stats

    def _walk_then_write(self, sliced: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Materialize the windowed rows, observing counts per group and slice during the write."""
        spark = sliced.sparkSession
        observation = Observation()
        slice_keys = [*self.keys, "_slice"]
        num_partitions = min(
            shuffle_partition_count(spark),
            estimate_input_bytes(sliced) // ONE_TASK_BYTES + 1,
        )
        windowed = self._in_windows(
            sliced.repartitionById(num_partitions, "_slice"), slice_keys
        )

        window = Window.partitionBy(*slice_keys).orderBy(*self.order)
        is_last = F.lead("_slice").over(window).isNull()
        with_counts = windowed.withColumn(
            "_rows", F.when(is_last, F.row_number().over(window))
        )
        counts = F.collect_list(
            F.when(F.isnotnull("_rows"), F.struct(*slice_keys, "_rows"))
        )
        materialized = materialize(
            with_counts.observe(observation, counts.alias("pieces")).drop("_rows")
        )
        stats_schema = dict(with_counts.select(*slice_keys, "_rows").dtypes)
        return materialized, literal_table(
            spark, stats_schema, observation.get["pieces"]
        ).coalesce(1)

    def _in_windows(self, rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*partition_by).orderBy(*self.order)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        new_columns = {}
        if self.number:
            new_columns[self.number] = F.row_number().over(window).cast("bigint")
        if self.size:
            new_columns[self.size] = F.count("*").over(full_window)
        for name, column in self.totals.items():
            new_columns[name] = F.sum(F.coalesce(column, F.lit(0))).over(running_window)
        for name, column in self.before.items():
            new_columns[name] = _nearest("lag", column).over(window)
        for name, column in self.after.items():
            new_columns[name] = _nearest("lead", column).over(window)
        return rows.withColumns(new_columns)

    def _carried(self, slice_stats: DataFrame) -> DataFrame:
        """Compute the values carried into each slice from the other slices of the same group.

        Only the first and last group of a slice can cross a boundary, so the result has at most
        two rows per slice, regardless of data size.
        """
        window = Window.partitionBy(*self.keys).orderBy("_slice")
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        other_row_count = F.sum("_rows").over(full_window) - F.col("_rows")
        carryover = [
            F.sum(name).over(preceding_window).alias(name) for name in self.totals
        ]
        carryover += [
            _nearest("lag", name).over(window).alias(name) for name in self.before
        ]
        carryover += [
            _nearest("lead", name).over(window).alias(name) for name in self.after
        ]
        if self.number:
            carryover.append(F.sum("_rows").over(preceding_window).alias(self.number))
        if self.size:
            carryover.append(other_row_count.alias(self.size))
        with_carryover = slice_stats.withColumns(
            {"_carried": F.struct(*carryover), "_elsewhere": other_row_count}
        )
        return with_carryover.filter("_elsewhere > 0")


def top_n_rows(
    rows: DataFrame, order: Sequence[str | Column], n: int, number: str
) -> DataFrame:
    """Return the first ``n`` rows by ``order``, numbered from 1. Each task emits at most ``n``."""
    top_rows = rows.orderBy(*order).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order)).alias(number), "*"
    )


def _nearest(function_name: str, column: str) -> Column:
    """Build ``lag`` or ``lead`` with IGNORE NULLS, which the PySpark functions do not expose."""
    return F.expr(f"{function_name}(`{column}`) IGNORE NULLS")
