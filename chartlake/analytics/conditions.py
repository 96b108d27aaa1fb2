"""Diagnosis prevalence and co-occurrence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.links import patient_reference
from chartlake.functions.times import age_in
from chartlake.operators.sequences import SequenceSpec
from chartlake.operators.sizes import materialize_if_needed
from chartlake.operators.skew import HotKeys, salted_join
from chartlake.sources.scratch import materialize
from chartlake.versions import current_records, hot_subjects

CODES_PER_BLOCK = 32


def prevalence(patients: DataFrame, conditions: DataFrame, year: int) -> DataFrame:
    """Compute the share of patients with each active diagnosis, by gender and age decade."""
    age = age_in(year)
    cohort = F.struct("gender", F.when(age >= 0, age - age % 10).alias("age_decade"))
    patient_cohorts = materialize_if_needed(
        current_records(patients, "gender", "birth_date")
    ).select(patient_reference().alias("subject_reference"), cohort.alias("cohort"))
    diagnoses = (
        current_records(conditions, "subject_reference", "code_code", "clinical_status")
        .filter("clinical_status = 'active' AND code_code IS NOT NULL")
        .select("subject_reference", "code_code")
        .distinct()
    )
    case_counts = (
        salted_join(
            diagnoses,
            patient_cohorts,
            ["subject_reference"],
            hot=hot_subjects(conditions),
        )
        .groupBy("code_code", "cohort")
        .agg(F.count("*").alias("patients"))
    )
    population = patient_cohorts.groupBy("cohort").agg(F.count("*").alias("population"))
    share = F.col("patients") / F.col("population")
    return case_counts.join(population, "cohort").select(
        "code_code", "cohort.*", "patients", "population", share.alias("prevalence")
    )


def compute_co_occurrence(conditions: DataFrame) -> DataFrame:
    """Compute the patient count and lift for each pair of codes that co-occur in a patient."""
    blocks = materialize(_build_code_blocks(conditions))
    code_counts = (
        blocks.select(F.explode("codes").alias("code")).groupBy("code").count()
    )
    total_patients = blocks.agg(F.count_if(F.col("block") == 1).cast("double")).scalar()
    enriched = pairs = materialize_if_needed(_count_code_pairs(blocks))
    for code_col, count_col in (("code_a", "patients_a"), ("code_b", "patients_b")):
        hot_keys = HotKeys.of(pairs, [code_col])
        enriched = salted_join(
            enriched, code_counts.toDF(code_col, count_col), [code_col], hot=hot_keys
        )
    marginal_product = F.col("patients_a").cast("double") * F.col("patients_b")
    lift = F.col("patients_both") * total_patients / marginal_product
    return enriched.select(
        "code_a",
        "code_b",
        "patients_both",
        "patients_a",
        "patients_b",
        lift.alias("lift"),
    )


def _build_code_blocks(conditions: DataFrame) -> DataFrame:
    """Split each patient's sorted distinct codes into numbered blocks (usually just one)."""
    subject_col = "subject_reference"
    diagnoses = (
        conditions.filter("is_current")
        .select(subject_col, "code_code")
        .dropna()
        .distinct()
    )
    sequence_spec = SequenceSpec(
        [subject_col], ["code_code"], number="place", size="code_count"
    )
    return (
        sequence_spec.over(diagnoses, hot_subjects(conditions))
        .groupBy(subject_col, F.ceil(F.col("place") / CODES_PER_BLOCK).alias("block"))
        .agg(
            F.sort_array(F.collect_list("code_code")).alias("codes"),
            F.ceil(F.max("code_count") / CODES_PER_BLOCK).alias("last_block"),
        )
    )


def _count_code_pairs(blocks: DataFrame) -> DataFrame:
    """Count patients per code pair without exploding all of a patient's pairs in one task.

    Each pair of a patient's blocks has a bounded size. Identical block pairs are aggregated across
    patients, which also spreads a skewed patient across partitions. Only then are they exploded
    into code pairs and their counts summed, giving one output row per code pair.
    """
    left_codes = F.col("codes").alias("lesser")
    right_codes = F.col("codes").alias("greater")
    later_block = F.explode(F.sequence(F.col("block") + 1, "last_block")).alias("block")
    same_block_pairs = blocks.filter(F.size("codes") > 1).select(
        left_codes, right_codes
    )
    cross_block_pairs = (
        blocks.filter("block < last_block")
        .select("subject_reference", left_codes, later_block)
        .join(blocks, ["subject_reference", "block"])
        .select("lesser", right_codes)
    )
    block_pairs = (
        same_block_pairs.unionByName(cross_block_pairs)
        .groupBy("lesser", "greater")
        .count()
    )
    return (
        block_pairs.select("count", "greater", F.explode("lesser").alias("code_a"))
        .select("count", "code_a", F.explode("greater").alias("code_b"))
        .filter("code_a < code_b")
        .groupBy("code_a", "code_b")
        .agg(F.sum("count").alias("patients_both"))
    )
