"""Expressions that convert classifier logits to probabilities, predicted classes and losses."""

from __future__ import annotations

from coursecast.functions.sql import literal

DECISION_THRESHOLD = 0.5
# Probabilities are clipped to [epsilon, 1 - epsilon] before taking the logarithm.
PROBABILITY_EPSILON = 1e-7
# Number of evenly spaced thresholds in [0, 1] used for the approximate AUC.
NUM_AUC_THRESHOLDS = 200


def sigmoid(logit: str) -> str:
    return f"1 / (1 + exp(-({logit})))"


def is_probability(value: str) -> str:
    return f"({value} >= 0 AND {value} <= 1)"


def class_from_probability(probability: str) -> str:
    """Predict 1 if the probability is strictly above the decision threshold, otherwise 0."""
    return f"int({probability} > {literal(DECISION_THRESHOLD)})"


def class_from_logits(logit_0: str, logit_1: str) -> str:
    """Predict the class with the larger logit. Ties resolve to class 0."""
    return f"int({logit_1} > {logit_0})"


def binary_cross_entropy(label: str, probability: str) -> str:
    lower_bound = literal(PROBABILITY_EPSILON)
    upper_bound = literal(1 - PROBABILITY_EPSILON)
    clipped = f"least(greatest({probability}, {lower_bound}), {upper_bound})"
    return f"-ln(if({label} = 1, {clipped}, 1 - {clipped}))"


def softmax_cross_entropy(label: str, logit_0: str, logit_1: str) -> str:
    """Compute the loss as a stable softplus of the logit difference, which stays finite for logits in the thousands."""
    logit_diff = f"if({label} = 1, {logit_0} - {logit_1}, {logit_1} - {logit_0})"
    return f"greatest({logit_diff}, 0D) + log1p(exp(-abs({logit_diff})))"


def threshold_bin(probability: str) -> str:
    """Return a probability's bin index: the number of interior AUC thresholds strictly below it."""
    num_bins = NUM_AUC_THRESHOLDS - 1
    nearest_index = f"rint({probability} * {num_bins})"
    return f"greatest(int({nearest_index}) - int({probability} <= {nearest_index} / {num_bins}), 0)"
