"""Logistic regression on hashed n-grams, with probabilities calibrated by Platt scaling."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from barloom.llm.ngrams import NUM_BUCKETS, NgramBag, NgramShares, build_ngram_bags
from barloom.llm.training import TrainingExamples, sigmoid


@dataclass(frozen=True)
class QualityModel:
    """Calibrated linear model over square-rooted n-gram frequencies (unit L2 norm per text)."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        examples: TrainingExamples,
        *,
        folds: int = 3,
        epochs: int = 6,
        learning_rate: float = 4.0
    ) -> "QualityModel":
        """Train one model per fold, average their weights, and calibrate on out-of-fold margins.

        If only one label is present, every text gets the smoothed prior; with no examples, 0.5.
        """
        labels = examples.labels
        weights = np.zeros(NUM_BUCKETS, np.float32)
        if len(set(labels.tolist())) < 2:
            return cls(weights, examples.prior_margin())
        features = [
            (buckets, np.sqrt(frequencies, out=frequencies))
            for buckets, frequencies in build_ngram_bags(examples.texts)
        ]
        fold_ids = np.empty(len(labels), int)
        fold_ids[np.argsort(labels, kind="stable")] = np.arange(len(labels)) % folds
        margins = np.zeros(len(labels))
        prior = examples.prior_margin()
        for fold in range(folds):
            fold_weights = _run_sgd(
                features,
                examples,
                np.flatnonzero(fold_ids != fold),
                epochs,
                learning_rate,
            )
            for row in np.flatnonzero(fold_ids == fold):
                buckets, values = features[row]
                margins[row] = fold_weights[buckets] @ values + prior
            weights += fold_weights / folds
        slope, intercept = fit_platt_scaling(margins, labels)
        return cls(weights * np.float32(slope), slope * prior + intercept)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text in a block."""
        matrix = NgramShares.of(texts)
        terms = self.weights.take(matrix.buckets) * np.sqrt(matrix.shares)
        return sigmoid(matrix.row_sums(terms) + self.bias)


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to log-odds, using damped Newton steps.

    Targets are smoothed so that both parameters stay finite when the labels are perfectly separable.
    """
    num_positives = labels.sum()
    targets = np.where(
        labels == 1,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])

    def log_loss(params: np.ndarray) -> float:
        logits = design_matrix @ params
        return float(np.sum(np.logaddexp(0, logits) - targets * logits))

    params = np.zeros(2)
    while True:
        probs = sigmoid(design_matrix @ params)
        hessian = design_matrix.T @ (
            design_matrix * (probs * (1 - probs))[:, None]
        ) + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design_matrix.T @ (probs - targets))
        while log_loss(params - step) > log_loss(params):
            step /= 2
        if log_loss(params) - log_loss(params - step) < 1e-9:
            return float(params[0]), float(params[1])
        params -= step


def _run_sgd(
    features: Sequence[NgramBag],
    examples: TrainingExamples,
    train_rows: np.ndarray,
    epochs: int,
    learning_rate: float,
) -> np.ndarray:
    """Fit weights on ``train_rows`` with SGD, decaying the learning rate linearly to zero.

    The bias is fixed at the prior, so that a text is not rejected just for having unseen n-grams.
    """
    rng = np.random.default_rng(0)
    sample_order = np.concatenate([rng.permutation(train_rows) for _ in range(epochs)])
    weights = np.zeros(NUM_BUCKETS, np.float32)
    prior = examples.prior_margin()
    for row, step_size in zip(
        sample_order,
        np.linspace(learning_rate, 0, len(sample_order), endpoint=False),
        strict=True,
    ):
        buckets, values = features[row]
        active_weights = weights.take(buckets)
        scaled_error = float(
            step_size
            * (examples.labels[row] - sigmoid(active_weights @ values + prior))
        )
        weights.put(buckets, active_weights + scaled_error * values)
    return weights
