"""Training configuration: hyperparameters, early stopping and learning rate scheduling."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from coursecast.learning.network import Layer, Network
from coursecast.learning.objectives import Objective

# Metrics per completed epoch. The learning rate and early stopping use no other state, so resumed runs behave the same.
History = Sequence[Mapping[str, float]]


@dataclass(frozen=True)
class EarlyStopping:
    """Stop training after ``patience`` epochs without improvement in the monitored metric."""

    watch: str
    patience: int
    higher_is_better: bool = False

    def best_epoch(self, history: History) -> int:
        """Return the first epoch with the best metric value. Epochs with a missing value rank last."""
        costs = [
            metrics.get(self.watch, math.nan) * (-1 if self.higher_is_better else 1)
            for metrics in history
        ]
        return 1 + int(np.argmin(np.nan_to_num(costs, nan=math.inf)))


@dataclass(frozen=True)
class ReduceLROnPlateau:
    """Reduce the learning rate whenever the monitored loss has not improved for ``patience`` consecutive epochs."""

    watch: str
    patience: int
    absolute_gain: float = 0.0
    relative_gain: float = 0.0
    factor: float = 0.5
    lowest_rate: float = 0.0

    def rate_after(self, history: History, learning_rate: float) -> float:
        best_loss, stalled_epochs = math.inf, 0
        for metrics in history:
            loss = metrics.get(self.watch, math.nan)
            if loss < best_loss * (1 - self.relative_gain) - self.absolute_gain:
                best_loss, stalled_epochs = loss, 0
            elif (stalled_epochs := stalled_epochs + 1) == self.patience:
                learning_rate = max(learning_rate * self.factor, self.lowest_rate)
                stalled_epochs = 0
        return learning_rate


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and training hyperparameters. Customize a preset with ``dataclasses.replace``.

    Attributes:
        hidden: Widths of the ReLU layers.
        dropout: Dropout rate after each hidden layer.
        batch_size: Rows per Adam step; None takes one full-batch step per epoch.
        workers: Number of blocks trained in parallel, one per task. Set it to the number of cores to train on.
            With mini-batches, an epoch takes ``rows / (workers * batch_size)`` sequential steps.
        steps_per_round: Upper bound on the average number of steps per worker before weights are averaged.
        max_rounds: Maximum averaging rounds per epoch. If the data would need more, each worker takes a multiple of
            ``steps_per_round`` per round, so no rows or steps are skipped.
        batch_norm: Apply batch normalization after each ReLU.
        he_start: Initialize with He-normal hidden weights, a Glorot-uniform output layer and zero biases. Otherwise
            all weights and biases are drawn uniformly within +/- 1 / sqrt(fan_in).
        l2_penalty: Coefficient of the squared hidden weights added to the loss.
        weight_decay: Multiple of each parameter added to its gradient; excluded from the reported loss.
        loss_per_batch: Average the reported loss over batches instead of rows.
        precision: NumPy dtype used for training. Scoring always uses double precision.
    """

    objective: Objective
    hidden: tuple[int, ...]
    dropout: tuple[float, ...]
    epochs: int
    batch_size: int | None = None
    workers: int = 8
    steps_per_round: int = 512
    max_rounds: int = 3
    learning_rate: float = 1e-3
    adam_epsilon: float = 1e-8
    batch_norm: bool = False
    he_start: bool = False
    l2_penalty: float = 0.0
    weight_decay: float = 0.0
    rate_cut: ReduceLROnPlateau | None = None
    early_stop: EarlyStopping | None = None
    loss_per_batch: bool = False
    precision: str = "float32"
    seed: int = 42

    def __post_init__(self) -> None:
        if len(self.dropout) != len(self.hidden):
            raise ValueError("Give one dropout rate per hidden layer.")
        if self.batch_norm and self.batch_size is None:
            raise ValueError("Batch normalization needs a batch size.")
        if min(self.workers, self.steps_per_round) < 1:
            raise ValueError("A round needs at least one worker and one step.")
        if self.max_rounds < 1:
            raise ValueError("An epoch needs at least one round.")

    def rounds(self, num_rows: int) -> int:
        """Return the number of weight averaging rounds in an epoch over ``num_rows`` rows."""
        if not self.batch_size:
            return 1
        return min(
            math.ceil(
                num_rows / (self.workers * self.steps_per_round * self.batch_size)
            ),
            self.max_rounds,
        )

    def next_rate(self, history: History) -> float:
        return (
            self.rate_cut.rate_after(history, self.learning_rate)
            if self.rate_cut
            else self.learning_rate
        )

    def best_epoch(self, history: History) -> int:
        """Return the epoch whose weights to keep: the best one with early stopping, otherwise the last."""
        return (
            self.early_stop.best_epoch(history)
            if self.early_stop and history
            else len(history)
        )

    def is_finished(self, history: History) -> bool:
        patience = self.early_stop.patience if self.early_stop else math.inf
        return (
            len(history) >= self.epochs
            or len(history) - self.best_epoch(history) >= patience
        )

    def new_network(self, num_inputs: int, num_outputs: int) -> Network:
        rng = np.random.default_rng(self.seed)
        layer_dims = list(pairwise((num_inputs, *self.hidden, num_outputs)))
        hidden_layers = [
            self._new_layer(rng, *dims, is_hidden=True) for dims in layer_dims[:-1]
        ]
        return Network.of(
            [*hidden_layers, self._new_layer(rng, *layer_dims[-1], is_hidden=False)]
        )

    def _new_layer(
        self, rng: np.random.Generator, fan_in: int, fan_out: int, is_hidden: bool
    ) -> Layer:
        if not self.he_start:
            bound = 1 / math.sqrt(fan_in)
            weights = rng.uniform(-bound, bound, (fan_out, fan_in))
            bias = rng.uniform(-bound, bound, fan_out)
        elif is_hidden:
            weights = rng.normal(0, math.sqrt(2 / fan_in), (fan_out, fan_in))
            bias = np.zeros(fan_out)
        else:
            bound = math.sqrt(6 / (fan_in + fan_out))
            weights = rng.uniform(-bound, bound, (fan_out, fan_in))
            bias = np.zeros(fan_out)
        layer = {"weights": weights, "bias": bias}
        if self.batch_norm and is_hidden:
            ones, zeros = np.ones(fan_out), np.zeros(fan_out)
            layer |= {
                "gamma": ones,
                "beta": zeros,
                "moving_mean": zeros,
                "moving_var": ones,
            }
        return layer
