"""Training objectives: loss functions and their metrics.

Each objective computes the per-row loss and its gradient with respect to the outputs. For the learning curves,
``tally`` aggregates a task's rows into partial sums, and ``measures`` computes metrics from the totals across tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from coursecast.functions.scores import NUM_AUC_THRESHOLDS, DECISION_THRESHOLD

Sums = dict[str, np.ndarray]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _softplus(values: np.ndarray) -> np.ndarray:
    return np.maximum(values, 0) + np.log1p(np.exp(-np.abs(values)))


def _logit_difference(logits: np.ndarray) -> np.ndarray:
    """Return each row's second logit minus its first as a 1-D array, since NumPy is slow on very narrow matrices."""
    return logits[:, 1] - logits[:, 0]


@dataclass(frozen=True)
class SquaredError:
    """Squared error for regression with one output per target, averaged over the outputs."""

    def losses(self, outputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        return np.square(outputs - targets).mean(axis=1)

    def slope(self, outputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        return (outputs - targets) * (2 / outputs.shape[1])

    def tally(self, outputs: np.ndarray, targets: np.ndarray) -> Sums:
        errors = np.abs(outputs - targets).astype(np.float64)
        return {
            "absolute_error": errors.mean(axis=1).sum(),
            "squared_error": np.square(errors).mean(axis=1).sum(),
        }

    def measures(self, sums: Sums) -> dict[str, float]:
        return {
            "mae": sums["absolute_error"] / sums["rows"],
            "mse": sums["squared_error"] / sums["rows"],
        }


@dataclass(frozen=True)
class BinaryCrossEntropy:
    """Cross-entropy for binary classification with a single logit."""

    def losses(self, outputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        return _softplus((1 - 2 * targets) * outputs)[:, 0]

    def slope(self, outputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        return _sigmoid(outputs) - targets

    def tally(self, outputs: np.ndarray, targets: np.ndarray) -> Sums:
        probabilities = _sigmoid(outputs[:, 0].astype(np.float64))
        labels = targets[:, 0].astype(int)
        num_bins = NUM_AUC_THRESHOLDS - 1
        bin_indices = np.searchsorted(np.arange(1, num_bins) / num_bins, probabilities)
        return {
            "confusion": np.bincount(
                2 * labels + (probabilities > DECISION_THRESHOLD), minlength=4
            ),
            "steps": np.bincount(
                num_bins * labels + bin_indices, minlength=2 * num_bins
            ).reshape(2, num_bins),
        }

    def measures(self, sums: Sums) -> dict[str, float]:
        tn, fp, fn, tp = sums["confusion"]
        negatives, positives = sums["steps"].astype(np.float64)
        num_pairs = negatives.sum() * positives.sum()
        return {
            "auc": (
                positives @ (np.cumsum(negatives) - negatives / 2) / num_pairs
                if num_pairs
                else 0.0
            ),
            "accuracy": (tn + tp) / sums["rows"],
            "precision": tp / max(tp + fp, 1),
            "recall": tp / max(tp + fn, 1),
        }


@dataclass(frozen=True)
class TwoLogitCrossEntropy:
    """Softmax cross-entropy for two classes with one logit each. It depends only on the logit difference."""

    def losses(self, outputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        return _softplus((1 - 2 * targets[:, 0]) * _logit_difference(outputs))

    def slope(self, outputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        errors = _sigmoid(_logit_difference(outputs)) - targets[:, 0]
        gradient = np.empty(outputs.shape, errors.dtype)
        gradient[:, 0], gradient[:, 1] = -errors, errors
        return gradient

    def tally(self, outputs: np.ndarray, targets: np.ndarray) -> Sums:
        return {
            "correct": np.count_nonzero(
                (_logit_difference(outputs) > 0) == targets[:, 0]
            )
        }

    def measures(self, sums: Sums) -> dict[str, float]:
        return {"accuracy_pct": 100 * sums["correct"] / sums["rows"]}


Objective = SquaredError | BinaryCrossEntropy | TwoLogitCrossEntropy
