"""Purge patients whose retention period has expired, along with all their records and versions."""

import logging
from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from chartlake.operators.frames import union_all
from chartlake.operators.membership import (
    semi_join_keys,
    estimate_key_bytes,
    anti_join_keys,
)
from chartlake.session import map_concurrently
from chartlake.sources.scratch import materialized
from chartlake.sources.tables import FOLDER, Table

log = logging.getLogger(__name__)

# Deliberately permissive for purging: also matches URLs, versioned and lowercase references.
_PATIENT_REFERENCE_PATTERN = r"(?:\A|/)[Pp]atient/([^/]*)"


class PurgeStats(NamedTuple):
    rows_before: int
    rows_deleted: int
    rows_after: int
    patients_affected: int


def purge_expired(
    tables: Mapping[str, Table], loads: Mapping[str, DataFrame], cutoff: date
) -> dict[str, PurgeStats]:
    """Delete all rows of known patients with no data ingested since ``cutoff``.

    Both mappings are keyed by resource type. Patients with pending rows in ``loads`` are retained.
    Each table is updated atomically, the patient table last, so an interrupted purge can be
    retried. Raw pages, bronze tables and side tables are not purged.
    """
    spark = tables["Patient"].spark
    observation = Observation()
    histories = {name: table.read() for name, table in tables.items()}
    expired_df = _expired_patients(histories, loads, cutoff)
    with materialized(
        expired_df.observe(observation, estimate_key_bytes(["_patient"]).alias("size"))
    ) as ids_df:

        def purge(resource: str) -> PurgeStats:
            return _purge(
                tables[resource],
                _extract_patient_id(resource),
                ids_df,
                observation.get["size"],
            )

        child_stats = map_concurrently(
            spark, purge, (name for name in tables if name != "Patient")
        )
        return {"Patient": purge("Patient")} | child_stats


def _extract_patient_id(resource: str) -> Column:
    ref = F.col("subject_reference")
    subject_id = F.when(
        ref.rlike(_PATIENT_REFERENCE_PATTERN),
        F.regexp_extract(ref, _PATIENT_REFERENCE_PATTERN, 1),
    )
    return (F.col("id") if resource == "Patient" else subject_id).alias("_patient")


def _expired_patients(
    histories: Mapping[str, DataFrame], loads: Mapping[str, DataFrame], cutoff: date
) -> DataFrame:
    def select_activity(resource: str, df: DataFrame, is_recent: Column) -> DataFrame:
        is_known = F.lit(resource == "Patient").alias("is_known")
        return df.select(
            _extract_patient_id(resource), is_known, is_recent.alias("is_recent")
        )

    in_retention = F.col("ingestion_date") >= cutoff.isoformat()
    history_dfs = [
        select_activity(resource, df, in_retention)
        for resource, df in histories.items()
    ]
    pending_dfs = [
        select_activity(resource, df, F.lit(True)) for resource, df in loads.items()
    ]
    has_expired = (F.bool_or("is_known") & ~F.bool_or("is_recent")).alias("has_expired")
    patients_df = (
        union_all(history_dfs + pending_dfs).groupBy("_patient").agg(has_expired)
    )
    return patients_df.filter("has_expired AND _patient IS NOT NULL").select("_patient")


def _purge(
    table: Table, patient_id: Column, expired_df: DataFrame, key_bytes: int
) -> PurgeStats:
    """Delete the rows of expired patients, rewriting only the folders that contain them."""
    base = table.snapshot()
    rows_before = table.read().count()
    folders = table.folders_with(
        base.columns,
        base.folders,
        lambda df: semi_join_keys(df[FOLDER, patient_id], expired_df, key_bytes),
    )
    if not folders:
        return PurgeStats(rows_before, 0, rows_before, 0)
    df = table.scan(base.columns, folders).select("*", patient_id)
    patient_count = semi_join_keys(
        df.select("_patient").distinct(), expired_df, key_bytes
    ).count()
    table.publish(
        base,
        [table.stage(anti_join_keys(df, expired_df, key_bytes).drop("_patient"))],
        folders,
    )
    for path in table.erase_own(folders):
        log.warning(
            "%s is no part of its table any more, but holds erased rows: remove it",
            path,
        )
    rows_after = table.read().count()
    return PurgeStats(rows_before, rows_before - rows_after, rows_after, patient_count)
