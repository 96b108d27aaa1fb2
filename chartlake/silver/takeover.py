"""Migrate legacy histories whose columns were flattened with different rules or edited manually."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from chartlake.bronze.flatten import reflatten
from chartlake.functions.quantities import is_json_number
from chartlake.lakehouse import SilverTable
from chartlake.operators import scd2
from chartlake.schemas import FLAT_COLUMNS

_JSON_NUMBER_PATTERN = r"\A-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?\z"


class DriftStats(NamedTuple):
    """Total row count and counts, by category, of rows where a column differs from the raw JSON."""

    row_count: int
    drifted_rows: int
    drifted_current: int
    filled_rows: int
    cleared_rows: int


def migrate_legacy_history(
    table: SilverTable, legacy_df: DataFrame, resource: str
) -> dict[str, DriftStats]:
    """Overwrite the table with the re-flattened legacy rows and return drift stats per column.

    Drift is counted and corrected in a single pass with no shuffle. The table is published only
    after validating that the staged rows are complete and free of drift.
    """
    columns = ["id", *FLAT_COLUMNS[resource]]
    observation = Observation()
    flat_df = _reflatten_rows(legacy_df, resource, columns).observe(
        observation, *_drift_counts(columns)
    )
    base = table.snapshot()
    staged = table.stage(scd2.with_record_hash(flat_df.drop("_stored"), table.spec))
    drift = _drift_by_column(observation.get, columns)

    staged_df = _reflatten_rows(
        table.scan(staged.columns, staged.folders), resource, columns
    )
    staged_drift = _drift_by_column(
        staged_df.agg(*_drift_counts(columns)).first().asDict(), columns
    )
    if set(staged_drift.values()) != {DriftStats(drift["id"].row_count, 0, 0, 0, 0)}:
        raise RuntimeError(
            f"the rows written to {table.location.path} are not sound: {staged_drift}"
        )
    table.publish(base, [staged], base.folders)
    return drift


def _reflatten_rows(df: DataFrame, resource: str, columns: Sequence[str]) -> DataFrame:
    """Re-flatten the rows, keeping their previous values in a ``_stored`` struct.

    A different JSON representation of the same number is preserved and does not count as drift.
    """
    flat_df = reflatten(df.withColumn("_stored", F.struct(*columns)), resource)
    if "value_quantity" not in columns:
        return flat_df
    old = F.col("_stored.value_quantity")
    new = F.col("value_quantity")
    json_value = F.try_variant_get(
        F.try_parse_json("raw_json"), "$.valueQuantity.value", "variant"
    )
    same_number = (old != new) & (old.try_cast("double") == new.try_cast("double"))
    is_reformatted = (
        same_number & old.rlike(_JSON_NUMBER_PATTERN) & is_json_number(json_value)
    )
    return flat_df.withColumn(
        "value_quantity", F.when(is_reformatted, old).otherwise(new)
    )


def _drift_counts(columns: Sequence[str]) -> list[Column]:
    counts = []
    for name in columns:
        old, new = F.col("_stored")[name], F.col(name)
        has_drift = ~old.eqNullSafe(new)
        conditions = F.lit(True), F.col("is_current"), old.isNull(), new.isNull()
        metrics = F.count("*"), *(
            F.count_if(has_drift & condition) for condition in conditions
        )
        named_metrics = zip(metrics, DriftStats._fields, strict=True)
        counts += [metric.alias(f"{name} {field}") for metric, field in named_metrics]
    return counts


def _drift_by_column(
    counts: Mapping[str, int], columns: Sequence[str]
) -> dict[str, DriftStats]:
    return {
        name: DriftStats(*(counts[f"{name} {f}"] for f in DriftStats._fields))
        for name in columns
    }
