"""Training configurations for the five networks used by the jobs, and their variants."""

from __future__ import annotations

from dataclasses import replace

from coursecast.learning.objectives import (
    BinaryCrossEntropy,
    SquaredError,
    TwoLogitCrossEntropy,
)
from coursecast.learning.recipe import EarlyStopping, ReduceLROnPlateau, TrainingConfig

OUTCOME_REGRESSOR = TrainingConfig(
    objective=SquaredError(),
    hidden=(256, 128, 64),
    dropout=(0.3, 0.3, 0.3),
    batch_norm=True,
    he_start=True,
    l2_penalty=1e-3,
    adam_epsilon=1e-7,
    batch_size=64,
    epochs=70,
    rate_cut=ReduceLROnPlateau(
        "val_loss", patience=10, absolute_gain=1e-4, lowest_rate=1e-7
    ),
    early_stop=EarlyStopping("val_loss", patience=20),
)
COMPLETION_CLASSIFIER = replace(
    OUTCOME_REGRESSOR,
    objective=BinaryCrossEntropy(),
    batch_size=32,
    early_stop=EarlyStopping("val_auc", patience=30, higher_is_better=True),
)

PASS_FAIL_CLASSIFIER = TrainingConfig(
    objective=TwoLogitCrossEntropy(),
    hidden=(64, 32),
    dropout=(0.2, 0.0),
    weight_decay=1e-5,
    epochs=150,
)
DEEP_PASS_FAIL_CLASSIFIER = replace(
    PASS_FAIL_CLASSIFIER, hidden=(128, 64, 32), dropout=(0.3, 0.0, 0.0)
)
# A short warm-up, followed by a longer fine-tuning run at one tenth of the learning rate.
WARM_UP = replace(PASS_FAIL_CLASSIFIER, weight_decay=0.0, epochs=20)
FINE_TUNING = replace(WARM_UP, learning_rate=1e-4, epochs=100)

FIVE_TARGET_REGRESSOR = TrainingConfig(
    objective=SquaredError(),
    hidden=(128, 64, 32),
    dropout=(0.0, 0.1, 0.0),
    weight_decay=1e-5,
    learning_rate=5e-3,
    batch_size=32,
    epochs=100,
    rate_cut=ReduceLROnPlateau("loss", patience=6, relative_gain=1e-4),
    loss_per_batch=True,
)


def make_deterministic(config: TrainingConfig) -> TrainingConfig:
    """Disable dropout and use float64 so that full-batch training depends only on the data and initial weights."""
    return replace(config, dropout=(0.0,) * len(config.hidden), precision="float64")
