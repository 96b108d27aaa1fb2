"""Read-only audit queries over a directory of extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chartlake.audit import counts, history, integrity, payloads
from chartlake.config import load_config
from chartlake.operators.frames import union_labelled
from chartlake.schemas import CLINICAL_TYPES, FLAT_COLUMNS
from chartlake.sources.extracts import Extracts

SNAPSHOT_DAY = date(2024, 12, 31)


def version_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ids, current versions and historical versions in each silver table."""
    return counts.count_versions(Extracts(spark, data_dir).histories())


def version_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the full history of every patient that has more than one stored row."""
    patients = Extracts(spark, data_dir).history("Patient")
    return history.get_multi_version_rows(
        patients, ["name_family", "address_city", "gender"]
    )


def loaded_ids_silver_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pre-merge silver rows for the patients in the latest load."""
    extracts = Extracts(spark, data_dir)
    ids = history.get_latest_load_ids(extracts.loads("Patient"))
    columns = ["name_family", "gender", "address_city"]
    return history.get_versions_for_ids(extracts.history("Patient"), ids, columns).drop(
        "version_type"
    )


def history_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ids whose version chains violate SCD Type 2 rules."""
    return integrity.find_version_chain_violations(
        Extracts(spark, data_dir).histories()
    )


def patient_snapshot_as_of(
    spark: SparkSession, data_dir: str, day: date = SNAPSHOT_DAY
) -> DataFrame:
    """Return a snapshot of the patient table as of ``day``."""
    patients = Extracts(spark, data_dir).history("Patient")
    return history.snapshot(patients, day, list(FLAT_COLUMNS["Patient"]))


def patient_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every change to a patient's tracked attributes, with the old and new values."""
    tracked_cols = load_config().silver["patient"].tracked
    return history.build_change_log(
        Extracts(spark, data_dir).history("Patient"), tracked_cols
    )


def encounter_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the counts and durations of encounter status transitions."""
    return history.count_status_transitions(
        Extracts(spark, data_dir).history("Encounter")
    )


def daily_version_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the versions opened, closed and valid per day in each silver table."""
    return counts.count_versions_per_day(Extracts(spark, data_dir).histories())


def reference_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that encounters, observations and conditions reference a known patient."""
    extracts = Extracts(spark, data_dir)
    return integrity.check_subject_references(
        extracts.history("Patient"), extracts.histories(*CLINICAL_TYPES)
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile entry counts across raw, bronze and the merge source."""
    return counts.reconcile_entry_counts(Extracts(spark, data_dir).landed_pages())


def flat_column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per history column whose stored value differs from the re-flattened JSON."""
    histories = Extracts(spark, data_dir).histories()
    keep_zero = load_config().keep_zero_quantities
    return union_labelled(
        {
            name: payloads.count_column_drift(df, name, keep_zero)
            for name, df in histories.items()
        }
    )


def stale_merge_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ids for which a merge would use a stale record although a newer one was loaded."""
    return union_labelled(Extracts(spark, data_dir).all_loads(), payloads.stale_sources)
