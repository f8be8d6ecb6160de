"""Test per-task neural network computations, learning rate schedules and early stopping."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pytest

from coursecast.learning.network import (
    adam_step,
    aligned_copy,
    backpropagate,
    forward,
    sample_dropout_mask,
)
from coursecast.plans.recipes import (
    COMPLETION_CLASSIFIER,
    DEEP_PASS_FAIL_CLASSIFIER,
    FIVE_TARGET_REGRESSOR,
    OUTCOME_REGRESSOR,
    PASS_FAIL_CLASSIFIER,
)


@pytest.mark.parametrize(
    ("recipe", "outputs", "targets"),
    [
        (OUTCOME_REGRESSOR, 4, 4),
        (COMPLETION_CLASSIFIER, 1, 1),
        (DEEP_PASS_FAIL_CLASSIFIER, 2, 1),
    ],
)
def test_gradients_match_finite_differences(recipe, outputs, targets):
    rng = np.random.default_rng(0)
    network = replace(recipe, hidden=(6, 5, 4)).new_network(3, outputs)
    network.values[:] += rng.normal(0, 0.1, len(network.values))
    x = rng.normal(size=(9, 3))
    y = rng.integers(0, 2, (9, targets)).astype(float)

    def loss_and_gradient(params):
        gradient = network.zeros()
        layers = network.holding(params.copy()).layers()
        dropout_rng = np.random.default_rng(1)
        result = backpropagate(
            layers,
            gradient.layers(),
            x,
            lambda o: recipe.objective.slope(o, y),
            recipe.dropout,
            dropout_rng,
        )
        return recipe.objective.losses(result, y).sum(), gradient.values

    params = network.values
    deltas = 1e-6 * np.eye(len(network.values))
    numerical_grad = [
        (loss_and_gradient(params + delta)[0] - loss_and_gradient(params - delta)[0])
        / 2e-6
        for delta in deltas
    ]
    np.testing.assert_allclose(
        loss_and_gradient(params)[1], numerical_grad, rtol=1e-4, atol=1e-6
    )


def test_dropout_preserves_expected_output():
    recipe = replace(PASS_FAIL_CLASSIFIER, hidden=(16,), dropout=(0.3,))
    network = recipe.new_network(3, 2)
    x = np.ones((40_000, 3))
    gradients = network.zeros().layers()
    rng = np.random.default_rng(0)
    dropout_outputs = backpropagate(
        network.layers(), gradients, x, np.zeros_like, recipe.dropout, rng
    )
    assert dropout_outputs.std(axis=0).min() > 0.01
    np.testing.assert_allclose(
        dropout_outputs.mean(axis=0), forward(network.layers(), x[:1])[0], atol=0.005
    )


@pytest.mark.parametrize("dropout", [0.1, 0.2, 0.3, 0.5])
def test_dropout_mask_from_raw_bits_matches_float_sampling(dropout):
    rng, reference_rng = (np.random.Generator(np.random.SFC64(0)) for _ in range(2))
    for shape in [(512, 64), (512, 128), (513, 65)]:
        assert np.array_equal(
            sample_dropout_mask(shape, dropout, rng),
            reference_rng.random(shape, np.float32) >= dropout,
        )


def test_adam_matches_reference_update_rule():
    gradients = np.random.default_rng(0).normal(size=(30, 5)) * [1, 1e-9, 1e3, 0, 1]
    params, moments = np.ones(5), np.zeros((2, 5))
    expected, m, v = np.ones(5), 0, 0
    for step, gradient in enumerate(gradients, start=1):
        adam_step(params, moments, gradient.copy(), step, rate=0.01, epsilon=1e-8)
        m = 0.9 * m + 0.1 * gradient
        v = 0.999 * v + 0.001 * gradient**2
        expected -= 0.01 * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    np.testing.assert_allclose(params, expected, rtol=1e-12)


@pytest.mark.parametrize("shape", [(1,), (1001,), (2, 1001), (2, 64)])
def test_aligned_copy_preserves_values_and_aligns_rows_to_cache_lines(shape):
    original = np.random.default_rng(0).random(shape, np.float32)
    copy = aligned_copy(original)
    assert np.array_equal(copy, original) and not np.shares_memory(copy, original)
    assert all(row.ctypes.data % 64 == 0 for row in np.atleast_2d(copy))


def history(metric, values):
    return [{metric: value} for value in values]


@pytest.mark.parametrize(
    ("losses", "rate"),
    [
        ([1.0] * 10, 1e-3),
        ([1.0] * 11, 5e-4),
        ([1.0] * 20, 5e-4),
        ([1.0] * 21, 2.5e-4),
        ([1.0] + [0.99995] * 10, 5e-4),
        ([1.0] * 10 + [0.9998], 1e-3),
        ([1.0] * 500, 1e-7),
    ],
)
def test_learning_rate_halves_on_validation_loss_plateau(losses, rate):
    assert OUTCOME_REGRESSOR.next_rate(history("val_loss", losses)) == rate


@pytest.mark.parametrize(
    ("losses", "rate"), [([9.0] * 6, 5e-3), ([9.0] + [8.9995] * 6, 2.5e-3)]
)
def test_learning_rate_halves_on_training_loss_plateau_with_relative_threshold(
    losses, rate
):
    assert FIVE_TARGET_REGRESSOR.next_rate(history("loss", losses)) == rate


def test_early_stopping_respects_patience_and_keeps_first_best_epoch():
    losses = [3.0, 2.0, math.nan] + [2.0] * 19
    assert not OUTCOME_REGRESSOR.is_finished(history("val_loss", losses[:-1]))
    assert OUTCOME_REGRESSOR.is_finished(history("val_loss", losses))
    assert OUTCOME_REGRESSOR.best_epoch(history("val_loss", losses)) == 2
    assert (
        COMPLETION_CLASSIFIER.best_epoch(history("val_auc", [0.6, 0.8, 0.8, 0.7])) == 2
    )
    assert COMPLETION_CLASSIFIER.is_finished(
        history("val_auc", np.linspace(0.5, 0.9, 70))
    )


def test_rejects_inconsistent_recipes():
    with pytest.raises(ValueError, match="dropout"):
        replace(OUTCOME_REGRESSOR, hidden=(8,))
    with pytest.raises(ValueError, match="batch size"):
        replace(OUTCOME_REGRESSOR, batch_size=None)
