"""Semi-supervised document quality classifier based on co-training (Blum and Mitchell, 1998).

One logistic model uses text features and another uses only metadata. In each round, both score the
unlabelled documents, and each model's high-confidence predictions become pseudo-labels for the
other. Both are then calibrated on the full held-out set, and their log odds are combined. An
uninformative view is calibrated to the prior, so it does not affect the combined score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.llm.calibration import HeldOutScoreHistogram, LogisticModel, sigmoid
from chartlake.llm.quality_features import (
    PAGE_METADATA,
    extract_content_features,
    metadata_features,
    hash_metadata_fields,
    stored_features,
)
from chartlake.llm.texts import map_text_batches
from chartlake.operators.frames import expand_struct
from chartlake.operators.skew import HotKeys, salted_join
from chartlake.session import map_concurrently
from chartlake.sources.scratch import materialize, materialized

# Per view: the function that converts its column to a feature matrix, and its ridge penalty.
_VIEWS = {"content": (stored_features, 0.05), "metadata": (metadata_features, 2.0)}
_TEACHERS = {"content": "metadata", "metadata": "content"}

# Weight of a pseudo-label relative to a true label. Total pseudo-label weight is also capped at
# this fraction of the total true-label weight.
_PSEUDO_LABEL_WEIGHT = 0.2


@dataclass(frozen=True)
class QualityModel:
    """Calibrated per-view models, their shared prior log odds and last-round pseudo-label counts."""

    content: LogisticModel
    metadata: LogisticModel
    prior: float
    metadata_fields: Sequence[str]
    pseudo_labels: dict[str, int]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata_fields: Sequence[str] = PAGE_METADATA,
    rounds: int = 3,
    confidence: float = 0.97,
    max_labelled: int = 30_000,
) -> QualityModel | None:
    """Fit a quality model from ``labels``, which map ``doc_id`` to a ``quality`` of 0 or 1.

    ``metadata_fields`` are SQL expressions over the documents, each treated as a categorical
    feature. A quarter of the labelled texts are held out, and at most ``max_labelled`` of the rest
    are sampled for training. In each round, each view rescores all unlabelled documents, and
    predictions that reach ``confidence`` become pseudo-labels for the other view. Unlabelled
    documents are deduplicated on text and metadata.

    Null labels and labels with no matching document are ignored. Duplicate labels count once, and
    a document with conflicting labels is treated as unlabelled. Null metadata is its own category.
    Returns None unless the training sample contains both classes.
    """
    examples = materialize(_build_examples(docs, labels, metadata_fields))
    is_labelled = F.col("label").isNotNull()
    is_held_out = F.pmod("draw", F.lit(4)) == 0
    train_set = _collect_sample(
        examples.filter(is_labelled & ~is_held_out), max_labelled
    )
    n_pos = train_set["label"].to_numpy().sum()
    if not 0 < n_pos < len(train_set):
        return None

    models = {
        view: LogisticModel.fit(*_rows(view, train_set), ridge)
        for view, (_, ridge) in _VIEWS.items()
    }
    pseudo_label_counts = dict.fromkeys(_VIEWS, 0)
    with materialized(examples.filter(~is_labelled).distinct()) as unlabelled:

        def train_student(student: str) -> LogisticModel:
            teacher = _TEACHERS[student]
            scored = unlabelled.withColumn("logit", _logit(teacher, models[teacher]))
            confident = scored.filter(
                F.abs("logit") >= math.log(confidence / (1 - confidence))
            )
            aggregated = confident.groupBy(
                student, (F.col("logit") > 0).alias("label")
            ).count()
            with materialized(aggregated) as pseudo_labels:
                pseudo_label_counts[student] = (
                    pseudo_labels.agg(F.sum("count")).first()[0] or 0
                )
                return _refit_view(
                    student,
                    models[student],
                    train_set,
                    pseudo_labels,
                    pseudo_label_counts[student],
                )

        for _ in range(rounds):
            models = map_concurrently(docs.sparkSession, train_student, _VIEWS)

    held_out = examples.filter(is_labelled & is_held_out)
    for view, model in models.items():
        histogram = HeldOutScoreHistogram.of(
            held_out, _logit(view, model), F.col("label")
        )
        models[view] = model.then(histogram.calibration())
    n_neg, n_pos = (
        histogram.totals if all(histogram.totals) else (len(train_set) - n_pos, n_pos)
    )
    return QualityModel(
        *models.values(),
        math.log(n_pos / n_neg),
        tuple(metadata_fields),
        pseudo_label_counts,
    )


def score_quality(
    docs: DataFrame, model: QualityModel | None, threshold: float = 0.5
) -> DataFrame:
    """Add ``content_score``, ``metadata_score``, their combined ``quality_score``, and ``keep``.

    Each score is the probability that the document is high quality. ``keep`` is true when
    ``quality_score`` is at least ``threshold``. Null or blank text gets a quality score of 0. If
    ``model`` is None, scores are null and ``keep`` is always true. Rows are scored independently.
    Input columns are preserved, except that any with these four names are overwritten.
    """
    schema = "content_score double, metadata_score double, quality_score double"

    def score_batch(texts: pa.Array, slots: pa.Array) -> list:
        if model is None:
            return [pa.nulls(len(texts))] * 3
        features = extract_content_features(texts)
        content_logits = model.content.logits(features)
        metadata_logits = model.metadata.logits(metadata_features(slots))
        quality_scores = sigmoid(
            content_logits + metadata_logits - model.prior
        ) * features.any(axis=1)
        return [sigmoid(content_logits), sigmoid(metadata_logits), quality_scores]

    slots = hash_metadata_fields(model.metadata_fields if model else ())
    scored = expand_struct(docs, map_text_batches(score_batch, schema, slots))
    return scored.withColumn(
        "keep", F.coalesce(F.col("quality_score") >= threshold, F.lit(True))
    )


def _build_examples(
    docs: DataFrame, labels: DataFrame, metadata_fields: Sequence[str]
) -> DataFrame:
    """Return each document's two feature views, nullable ``label`` and ``draw`` sampling key.

    ``draw`` is a hash of the text, so duplicate texts fall in the same split.
    """

    def featurize_batch(texts: pa.Array) -> list:
        features = extract_content_features(texts)
        return [pa.FixedSizeListArray.from_arrays(features.ravel(), features.shape[1])]

    featurized = docs.select(
        "doc_id",
        F.xxhash64("text").alias("draw"),
        map_text_batches(featurize_batch, "content array<float>")["content"].alias(
            "content"
        ),
        hash_metadata_fields(metadata_fields).alias("metadata"),
    )
    is_positive = F.col("quality").cast("boolean")
    consensus_label = F.when(
        F.min(is_positive) == F.max(is_positive), F.min(is_positive)
    ).alias("label")
    doc_labels = labels.groupBy(
        F.col("doc_id").cast(docs.schema["doc_id"].dataType)
    ).agg(consensus_label)
    hot_keys = HotKeys.of(docs, ["doc_id"])
    return salted_join(featurized, doc_labels, ["doc_id"], "left", hot_keys).drop(
        "doc_id"
    )


def _collect_sample(examples: DataFrame, max_rows: int) -> pa.Table:
    ordered = examples.orderBy("draw", "metadata", "label")
    return ordered.limit(max_rows).select(*_VIEWS, "label").toArrow()


def _rows(view: str, examples: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a view's feature matrix, labels and sample weights (``count``, or 1 if absent)."""
    to_matrix, _ = _VIEWS[view]
    has_counts = "count" in examples.column_names
    sample_weights = (
        examples["count"].to_numpy() if has_counts else np.ones(len(examples))
    )
    return (
        to_matrix(examples[view].combine_chunks()),
        examples["label"].to_numpy(),
        sample_weights,
    )


def _refit_view(
    view: str,
    initial_model: LogisticModel,
    labelled: pa.Table,
    pseudo_labels: DataFrame,
    n_pseudo_labels: int,
) -> LogisticModel:
    """Refit a view's model on both true labels and pseudo-labels.

    Pseudo-labels stay on the executors, which aggregate their loss terms at each optimizer step.
    """
    (_, ridge), labelled_arrays = _VIEWS[view], _rows(view, labelled)
    pseudo_label_weight = _PSEUDO_LABEL_WEIGHT * min(
        1, len(labelled) / max(n_pseudo_labels, 1)
    )

    def compute_loss_terms(model: LogisticModel) -> np.ndarray:
        pseudo_label_terms = (
            _sum_loss_terms(view, model, pseudo_labels) if n_pseudo_labels else 0
        )
        return (
            model.loss_terms(*labelled_arrays)
            + pseudo_label_weight * pseudo_label_terms
        )

    return initial_model.refitted(compute_loss_terms, ridge)


def _sum_loss_terms(view: str, model: LogisticModel, examples: DataFrame) -> np.ndarray:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = sum(
            model.loss_terms(*_rows(view, pa.table(batch))) for batch in batches
        )
        if np.ndim(terms):
            yield pa.record_batch({"place": np.arange(len(terms)), "term": terms})

    partial_sums = examples.mapInArrow(sum_partition, "place bigint, term double")
    totals = partial_sums.groupBy("place").agg(F.sum("term").alias("term"))
    return totals.toArrow().sort_by("place")["term"].to_numpy()


def _logit(view: str, model: LogisticModel) -> Column:
    to_matrix, _ = _VIEWS[view]

    def predict_logits(batch: pa.Array) -> pa.Array:
        return pa.array(model.logits(to_matrix(batch)))

    return F.arrow_udf(predict_logits, "double").asNondeterministic()(view)
