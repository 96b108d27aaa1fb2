"""Inpatient stays and readmissions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.times import hours_between
from chartlake.operators.sequences import SequenceSpec
from chartlake.operators.sizes import materialize_if_needed
from chartlake.versions import current_records

READMISSION_HOURS = 720

_IS_ADMISSION = """
    class_code = 'IMP' AND status IN ('finished', 'in-progress')
    AND subject_reference IS NOT NULL AND period_start IS NOT NULL"""

IS_COMPLETED = "status = 'finished' AND period_end >= period_start"


def get_discharges_with_admission_history(encounters: DataFrame) -> DataFrame:
    """Return finished inpatient stays with the admission count at discharge and next admission.

    Each patient's admissions and discharges are processed as one timeline in a single pass.
    Admissions sort first on timestamp ties, so the next admission is strictly after the discharge.
    """
    columns = (
        "status",
        "class_code",
        "subject_reference",
        "period_start",
        "period_end",
    )
    admissions = materialize_if_needed(
        current_records(encounters, *columns).filter(_IS_ADMISSION)
    )
    event_times = F.array(
        "period_start", F.when(F.expr(IS_COMPLETED), F.col("period_end"))
    )
    is_admission = F.col("step") == 0
    timeline = (
        admissions.select("*", F.posexplode(event_times).alias("step", "time"))
        .filter("time IS NOT NULL")
        .drop("status", "class_code")
        .withColumn("admission", F.when(is_admission, F.struct("id", "period_start")))
        .withColumn("admitted", is_admission.cast("int"))
    )
    sequence_spec = SequenceSpec(
        ["subject_reference"],
        ["time", "step", "id"],
        totals={"admissions_so_far": "admitted"},
        after={"next": "admission"},
    )
    is_readmission = (
        hours_between("period_end", "next.period_start") <= READMISSION_HOURS
    )
    return (
        sequence_spec.over(timeline)
        .filter(~is_admission)
        .select(
            F.col("id").alias("encounter_id"),
            "subject_reference",
            "period_start",
            "period_end",
            "admissions_so_far",
            F.col("next.id").alias("next_encounter_id"),
            F.col("next.period_start").alias("next_start"),
            F.coalesce(is_readmission, F.lit(False)).alias("readmitted"),
        )
    )
