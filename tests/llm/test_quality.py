"""Test the co-trained quality classifier on held-out labels."""

from random import Random

import pytest
from pyspark.sql import functions as F

from chartlake.llm.quality import fit_quality_model, score_quality
from chartlake.llm.tables import read_table
from chartlake.operators.frames import literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_conflicting_columns,
    with_metadata,
)
from tests.support import values

LABEL_SCHEMA = {"doc_id": "bigint", "quality": "int"}


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    train_labels_df = read_table(spark, sample_dir, "labels").where("doc_id % 3 != 0")
    return fit_quality_model(
        read_table(spark, sample_dir, "documents"), train_labels_df
    )


def test_predicts_held_out_labels_with_calibrated_probabilities(
    spark, sample_dir, model
):
    held_out_df = read_table(spark, sample_dir, "labels").where("doc_id % 3 = 0")
    scored_df = score_quality(read_table(spark, sample_dir, "documents"), model).join(
        held_out_df, "doc_id"
    )
    predictions = (
        scored_df.select("quality", "keep", "quality_score").toArrow().to_pandas()
    )
    keep_rates = predictions.groupby("quality").keep.mean()
    assert keep_rates[1] >= 0.98 and keep_rates[0] <= 0.1
    assert ((predictions.quality_score - predictions.quality) ** 2).mean() < 0.02


def test_metadata_view_learns_unlabelled_sources_from_content_pseudo_labels(spark):
    """The spam is synthetic. Only the first two sources have labels."""
    rng = Random(1)
    sources = ["press", "farm", "new press", "new farm"]
    texts = [
        ("!! " if id % 2 else " ").join(random_words(rng, 60)) for id in range(1200)
    ]
    source_col = F.get(F.lit(sources), (F.col("doc_id") % 4).cast("int"))
    docs = with_conflicting_columns(
        with_metadata(documents(spark, texts)).withColumn("source", source_col)
    )
    labels = [(id, 1 - id % 2) for id in range(400) if id % 4 < 2]
    edge_case_labels = [(None, 1), (0, 1), (1, None), (2, 0), (2, 1), (9999, 0)]
    model = fit_quality_model(
        docs, literal_table(spark, LABEL_SCHEMA, labels + edge_case_labels), ["source"]
    )
    avg_score_by_source = dict(
        values(score_quality(docs, model).groupBy("source").avg("metadata_score"))
    )
    assert (
        avg_score_by_source["new press"] > 0.75 > 0.25 > avg_score_by_source["new farm"]
    )
    assert model.pseudo_labels["metadata"] > 300


def test_pseudo_labels_all_confident_documents_and_counts_duplicates_once(spark):
    """The spam is synthetic. 4,000 texts are unlabelled, and one of them has 2,000 duplicates."""
    rng = Random(2)
    texts = [
        ("!! " if id % 2 else " ").join(random_words(rng, 60)) for id in range(4400)
    ]
    source_col = F.get(F.lit(["press", "farm"]), (F.col("doc_id") % 2).cast("int"))
    duplicates = [(4401 + 2 * i, texts[-1]) for i in range(2000)]
    docs = with_metadata(documents(spark, texts + duplicates)).withColumn(
        "source", source_col
    )
    labels_df = literal_table(
        spark, LABEL_SCHEMA, [(id, 1 - id % 2) for id in range(400)]
    )
    low_threshold_model = fit_quality_model(docs, labels_df, ["source"], confidence=0.5)
    assert low_threshold_model.pseudo_labels == {"content": 4000, "metadata": 4000}


def test_scores_edge_cases_and_rejects_blank_documents(spark, model):
    docs = with_conflicting_columns(
        with_metadata(documents(spark, [*EDGE_CASE_TEXTS, (3, "one"), (None, "one")]))
    )
    scored_df = score_quality(
        docs.withColumn("lang", F.lit(None).cast("string")), model
    )
    rows = values(scored_df, "doc_id", "quality_score", "keep")
    assert [row[1:] for row in rows[:3]] == [(0, False)] * 3
    assert rows[3][1:] == rows[4][1:] == rows[-1][1:]
    assert len(rows) == 9 and all(0 <= score <= 1 for _, score, _ in rows)


@pytest.mark.parametrize("texts", [[], ["some text", None]])
def test_keeps_all_documents_when_a_label_class_is_missing(spark, texts):
    docs = with_metadata(documents(spark, texts))
    assert fit_quality_model(docs, literal_table(spark, LABEL_SCHEMA, [(0, 1)])) is None
    assert values(score_quality(docs, None), "quality_score", "keep") == [
        (None, True)
    ] * len(texts)
