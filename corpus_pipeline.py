"""Five-stage pipeline that turns raw documents into a sequence packing plan for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and
``benchmark`` tables. All but the last return the retained documents and preserve the input
columns, regardless of their names. Every stage returns an empty result for empty input.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm.decontamination import mark_contamination
from chartlake.llm.jaccard import find_near_duplicate_groups
from chartlake.llm.quality import fit_quality_model, score_quality
from chartlake.llm.queries import packing_plan
from chartlake.llm.representatives import keep_representatives
from chartlake.llm.secret_scan import (
    fit_secret_model,
    mask_secrets,
    generate_weak_labels,
)
from chartlake.llm.tables import read_table
from chartlake.operators.frames import unique_column_name
from chartlake.sources.scratch import materialize_with_shuffle_cleanup


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the co-trained classifier, including null and blank texts.

    Duplicate rows are kept or dropped together, and null ids or metadata do not cause rejection.
    If either class has no labelled documents, no model can be trained and all rows are kept.
    """
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return _filter_original_rows(
        docs, lambda df: score_quality(df, model).filter("keep")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate group (Jaccard similarity >= 0.8 on 5-word shingles).

    Rows with no words or a null id are never matched. Exact duplicate rows are kept once.
    """
    return keep_representatives(
        docs, find_near_duplicate_groups(docs, words=5, percent=80)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words covered by benchmark 13-grams.

    Each row is evaluated on its text alone. Null and empty texts are kept.
    """
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return _filter_original_rows(
        docs, lambda df: mark_contamination(df, benchmark_df).filter("NOT contaminated")
    )


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask all secrets and recompute ``n_chars``. All rows are kept, and null texts remain null."""
    masked_df = mask_secrets(docs, fit_secret_model(generate_weak_labels(docs)))
    return masked_df.withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into sequences. A null or empty text yields only the EOS token."""
    return packing_plan(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", mask_credentials),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_shuffle_cleanup(stage(spark, docs, sf_dir))
    return docs


def _filter_original_rows(
    docs: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the rows selected by ``filter_fn`` unchanged, even if it overwrites some columns."""
    original_column = unique_column_name("original", docs)
    return filter_fn(docs.withColumn(original_column, F.struct("*"))).select(
        f"{original_column}.*"
    )
