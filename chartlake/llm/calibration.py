"""Logistic regression and probability calibration of model scores on held-out data."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bin width and clipping limit for held-out scores, giving at most 2,402 (bin, label) counts.
_SCORE_STEP = 0.05
_SCORE_LIMIT = 30


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


@dataclass(frozen=True)
class LogisticModel:
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, features: np.ndarray, targets: np.ndarray, counts: np.ndarray, ridge: float
    ) -> LogisticModel:
        """Minimize the log loss with damped Newton steps, weighting rows by ``counts``."""
        initial_model = cls(np.zeros(features.shape[1]), 0.0)
        return initial_model.refitted(
            lambda model: model.loss_terms(features, targets, counts), ridge
        )

    def refitted(
        self, loss_terms: Callable[[LogisticModel], np.ndarray], ridge: float
    ) -> LogisticModel:
        """Like ``fit``, but warm-start from this model and use only aggregated ``loss_terms``."""
        params = np.append(self.weights, self.bias)
        num_params = len(params)
        penalty = np.append(np.full(len(self.weights), ridge), 1e-6)

        def evaluate_objective(
            params: np.ndarray,
        ) -> tuple[float, np.ndarray, np.ndarray]:
            terms = loss_terms(LogisticModel(params[:-1], params[-1]))
            return (
                terms[0] + penalty @ params**2 / 2,
                terms[1 : num_params + 1] + penalty * params,
                terms[num_params + 1 :].reshape(num_params, num_params)
                + np.diag(penalty),
            )

        loss, gradient, hessian = evaluate_objective(params)
        for _ in range(50):
            step = np.linalg.solve(hessian, gradient)
            if gradient @ step < 1e-4:
                break
            while (next_terms := evaluate_objective(params - step))[0] > loss:
                step /= 2
            params, (loss, gradient, hessian) = params - step, next_terms
        return LogisticModel(params[:-1], params[-1])

    def loss_terms(
        self, features: np.ndarray, targets: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return the log loss, gradient and Hessian as one flat vector, additive across rows."""
        design_matrix = np.column_stack([features, np.ones(len(features))])
        logits = design_matrix @ np.append(self.weights, self.bias)
        probs = sigmoid(logits)
        loss = counts @ (np.logaddexp(0, logits) - targets * logits)
        gradient = design_matrix.T @ (counts * (probs - targets))
        hessian = (design_matrix.T * (counts * probs * (1 - probs))) @ design_matrix
        return np.concatenate([[loss], gradient, hessian.ravel()])

    def logits(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias

    def then(self, calibrator: LogisticModel) -> LogisticModel:
        """Compose this model with a single-feature model that rescales its logit."""
        slope = calibrator.weights[0]
        return LogisticModel(self.weights * slope, self.bias * slope + calibrator.bias)


@dataclass(frozen=True)
class HeldOutScoreHistogram:
    """Held-out row counts by label and score bin. ``scores`` holds the lower bin edges."""

    scores: np.ndarray
    labels: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, score: Column, label: Column) -> HeldOutScoreHistogram:
        """Build the histogram over all rows, collecting only the bin counts to the driver."""
        bin_id = F.floor(
            F.greatest(F.least(score, F.lit(_SCORE_LIMIT)), F.lit(-_SCORE_LIMIT))
            / _SCORE_STEP
        )
        binned_df = df.select(bin_id.alias("step"), label.cast("int").alias("label"))
        histogram = np.array(
            sorted(binned_df.groupBy("step", "label").count().collect())
        ).reshape(-1, 3)
        return cls(histogram[:, 0] * _SCORE_STEP, histogram[:, 1] == 1, histogram[:, 2])

    @property
    def totals(self) -> tuple[int, int]:
        """The negative and positive row counts."""
        return self.counts[~self.labels].sum(), self.counts[self.labels].sum()

    def calibration(self) -> LogisticModel:
        """Fit Platt scaling with smoothed targets, or return the identity if a class is missing."""
        negatives, positives = self.totals
        if not negatives or not positives:
            return LogisticModel(np.ones(1), 0.0)
        targets = np.where(
            self.labels, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        return LogisticModel.fit(
            self.scores[:, None] + _SCORE_STEP / 2, targets, self.counts, ridge=0.01
        )

    def threshold_for_recall(self, recall: float) -> float:
        """Return the highest score threshold that achieves the given recall."""
        scores = self.scores[self.labels][::-1]
        counts = self.counts[self.labels][::-1]
        if not len(scores):
            return np.inf
        threshold = scores[np.searchsorted(np.cumsum(counts), recall * counts.sum())]
        return threshold if threshold > -_SCORE_LIMIT else -np.inf
