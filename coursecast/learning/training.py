"""Data-parallel training with one Spark job per round. Executors return only model-sized aggregates.

* **Full batch.** An epoch is one round: the blocks' gradients are summed and one Adam step is taken, exactly as on a
  single machine.
* **Mini-batch.** In each round, every worker starts from the same weights and runs Adam steps on its own block.
  Weights, moments and moving statistics are then averaged by row count (Zinkevich et al., 2010; McMahan et al., 2017).
  The number of rounds grows with the row count, up to ``TrainingConfig.max_rounds``; beyond that, a worker processes
  several blocks per round. Each epoch reshuffles the round order and the rows within each block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import repeat
from typing import NamedTuple

import numpy as np

from coursecast.learning.blocks import (
    TRAIN,
    VALIDATION,
    Block,
    Blocks,
    SequentialTask,
    BlockTask,
)
from coursecast.learning.model import Model
from coursecast.learning.network import (
    RandomBuffer,
    Network,
    TrainingPass,
    adam_step,
    aligned_copy,
    backpropagate,
    forward,
    flush_tiny_values,
)
from coursecast.learning.objectives import Objective, Sums
from coursecast.learning.recipe import History, TrainingConfig

# A full batch is processed in chunks of this many rows, which fit in the CPU cache.
_CHUNK_ROWS = 512
# An optimizer step makes a dozen passes over the parameters. Segments of this size stay in cache across those passes.
_VALUES_PER_SEGMENT = 20_480
_FLUSH_INTERVAL_STEPS = 64
# The per-round sums used to update the weights and optimizer state. All other sums feed the metrics.
_STATE_SUMS = ("gradient", "values", "moments", "adam_steps")


@dataclass(frozen=True)
class TrainingState:
    """State needed to resume a run: current weights, Adam state, history, and the best weights so far.

    Within an epoch, ``rounds_done`` counts the completed rounds and ``tally`` accumulates their training metric sums.
    ``request`` identifies the run.
    """

    model: Model
    moments: np.ndarray
    steps: float
    history: History
    best: Model
    request: str = ""
    rounds_done: int = 0
    tally: Sums = field(default_factory=dict)

    @classmethod
    def start(cls, model: Model, request: str = "") -> TrainingState:
        """Create the initial state with a fresh optimizer, from new or pretrained weights."""
        return cls(
            model, np.zeros((2, len(model.network.values))), 0, (), model, request
        )


def _l2_penalty(network: Network, config: TrainingConfig) -> float:
    return config.l2_penalty * sum(
        float(np.square(layer["weights"]).sum()) for layer in network.layers()[:-1]
    )


def _weight_decay_factors(network: Network, config: TrainingConfig) -> np.ndarray:
    """Return each parameter's gradient coefficient for the combined L2 penalty and weight decay."""
    factors = network.zeros()
    for layer in factors.layers():
        for name in layer.keys() - {"moving_mean", "moving_var"}:
            layer[name] += config.weight_decay
    for layer in factors.layers()[:-1]:
        layer["weights"] += 2 * config.l2_penalty
    return factors.values


def _scalar_if_uniform(factors: np.ndarray) -> np.ndarray:
    """Collapse an array of identical values to a scalar for faster multiplication."""
    return np.array(factors.flat[0]) if (factors == factors.flat[0]).all() else factors


def _stretches(
    values: np.ndarray, moments: np.ndarray, gradient: np.ndarray, decay: np.ndarray
) -> list[tuple]:
    """Split the vectors into corresponding segment views, with one scratch buffer shared by all segments."""
    scratch = aligned_copy(values[:_VALUES_PER_SEGMENT])
    splits = range(_VALUES_PER_SEGMENT, len(values), _VALUES_PER_SEGMENT)
    segments = zip(
        *(np.split(vector, splits) for vector in (values, *moments, gradient, decay))
    )
    return [
        (
            segment_values,
            (moment1, moment2),
            segment_gradient,
            _scalar_if_uniform(factors),
            scratch[: len(segment_values)],
        )
        for segment_values, moment1, moment2, segment_gradient, factors in segments
    ]


def _weighted_losses(
    objective: Objective, outputs: np.ndarray, block: Block
) -> np.ndarray:
    return (
        objective.losses(outputs, block.targets).astype(np.float64)
        * block.weights[:, 0]
    )


def _compute_metric_sums(
    objective: Objective,
    outputs: np.ndarray,
    block: Block,
    batch_rows: np.ndarray | None = None,
) -> Sums:
    """Compute a block's metric sums. Given ``batch_rows`` (each row's batch size), also sum the per-batch mean losses."""
    losses = _weighted_losses(objective, outputs, block)
    sums = {
        "rows": len(outputs),
        "loss": losses.sum(),
        **objective.tally(outputs, block.targets),
    }
    return (
        sums
        if batch_rows is None
        else sums | {"batch_loss": (losses / batch_rows).sum()}
    )


def _evaluate_block(network: Network, objective: Objective, block: Block) -> Sums:
    return _compute_metric_sums(
        objective, forward(network.layers(), block.inputs), block
    )


class _EpochContext(NamedTuple):
    """Per-epoch context sent to each task, with methods for full-batch and mini-batch training."""

    number: int
    network: Network
    recipe: TrainingConfig

    def random(self, block: Block) -> np.random.Generator:
        return np.random.Generator(
            np.random.SFC64([self.recipe.seed, self.number, block.number])
        )

    def slope(
        self, targets: np.ndarray, weights: np.ndarray | None, outputs: np.ndarray
    ) -> np.ndarray:
        loss_gradient = self.recipe.objective.slope(outputs, targets)
        return loss_gradient if weights is None else loss_gradient * weights

    def _passes(
        self,
        block: Block,
        chunk_size: int,
        network: Network,
        gradient: Network,
        rng: np.random.Generator,
    ) -> Iterator[np.ndarray]:
        """For each chunk of ``chunk_size`` rows, compute ``gradient`` in place and yield the outputs."""
        layers = network.layers()
        grad_layers = gradient.layers()
        dropout = self.recipe.dropout
        rng_buffer = RandomBuffer(rng)
        chunk_size = min(chunk_size, len(block.inputs))
        full_chunk_pass = TrainingPass(
            layers,
            grad_layers,
            chunk_size,
            dropout,
            fixed=self.recipe.batch_size is None,
        )
        is_weighted = (block.weights != 1).any()
        end = len(block.inputs) // chunk_size * chunk_size
        inputs, targets, weights = (
            matrix[:end].reshape(end // chunk_size, chunk_size, -1)
            for matrix in block[1:]
        )
        weights = _scalar_if_uniform(weights) if is_weighted else None
        for x, y, weight in zip(
            inputs, targets, weights if np.ndim(weights) else repeat(weights)
        ):
            yield full_chunk_pass.run(x, partial(self.slope, y, weight), rng_buffer)
        if end < len(block.inputs):
            loss_gradient_fn = partial(
                self.slope,
                block.targets[end:],
                block.weights[end:] if is_weighted else None,
            )
            yield backpropagate(
                layers,
                grad_layers,
                block.inputs[end:],
                loss_gradient_fn,
                dropout,
                rng_buffer,
            )

    def sum_gradients(self, block: Block) -> Sums:
        gradient = self.network.zeros()
        gradient_sum = np.zeros(len(self.network.values))
        outputs = []
        for chunk_outputs in self._passes(
            block, _CHUNK_ROWS, self.network, gradient, self.random(block)
        ):
            outputs.append(chunk_outputs)
            gradient_sum += gradient.values
        return {
            "gradient": gradient_sum,
            **_compute_metric_sums(
                self.recipe.objective, np.concatenate(outputs), block
            ),
        }

    def take_steps(
        self, moments: np.ndarray, steps: float, lr: float, blocks: Iterable[Block]
    ) -> Sums:
        values, moments, sums = (
            aligned_copy(self.network.values),
            aligned_copy(moments),
            {"batches": 0},
        )
        for block in blocks:
            metric_sums = self._step_through(
                block, values, moments, steps + sums["batches"], lr
            )
            sums = {
                name: sums.get(name, 0) + value for name, value in metric_sums.items()
            }
        state = {
            "values": values,
            "moments": moments,
            "adam_steps": steps + sums["batches"],
        }
        return sums | {name: sums["rows"] * value for name, value in state.items()}

    def _step_through(
        self,
        block: Block,
        values: np.ndarray,
        moments: np.ndarray,
        steps: float,
        lr: float,
    ) -> Sums:
        """Train on a block's mini-batches, updating ``values`` and ``moments`` in place, and return its metric sums."""
        config = self.recipe
        rng = self.random(block)
        gradient = self.network.holding(aligned_copy(np.zeros_like(values)))
        block = block.shuffled(rng)
        sizes = np.diff(
            [*range(0, len(block.inputs), config.batch_size), len(block.inputs)]
        )
        batch_rows = np.repeat(sizes, sizes)
        scaled_block = block._replace(
            weights=block.weights / batch_rows.astype(values.dtype)[:, None]
        )
        segments = _stretches(
            values,
            moments,
            gradient.values,
            aligned_copy(_weight_decay_factors(self.network, config)),
        )
        outputs = []
        for batch_outputs in self._passes(
            scaled_block, config.batch_size, self.network.holding(values), gradient, rng
        ):
            outputs.append(batch_outputs)
            for (
                segment_values,
                segment_moments,
                segment_gradient,
                decay,
                total_gradient,
            ) in segments:
                np.multiply(segment_values, decay, total_gradient)
                total_gradient += segment_gradient
                adam_step(
                    segment_values,
                    segment_moments,
                    total_gradient,
                    steps + len(outputs),
                    lr,
                    config.adam_epsilon,
                )
            if len(outputs) % _FLUSH_INTERVAL_STEPS == 0:
                flush_tiny_values(values, moments)
        return {
            **_compute_metric_sums(
                config.objective, np.concatenate(outputs), block, batch_rows
            ),
            "batches": len(sizes),
        }


def _cast_network(state: TrainingState, config: TrainingConfig) -> Network:
    network = state.model.network
    return network.holding(network.values.astype(config.precision, copy=False))


def _build_epoch_task(
    state: TrainingState, config: TrainingConfig, epoch: int, lr: float
) -> BlockTask:
    context = _EpochContext(epoch, _cast_network(state, config), config)
    if config.batch_size is None:
        return context.sum_gradients
    moments = state.moments.astype(config.precision, copy=False)
    return SequentialTask(partial(context.take_steps, moments, state.steps, lr))


def _apply_round_update(
    state: TrainingState, config: TrainingConfig, lr: float, sums: Sums
) -> TrainingState:
    """Return the state with its weights, optimizer state and metric totals updated from a round's sums."""
    network = state.model.network
    if config.batch_size is None:
        values = network.values.astype(np.float64)
        moments = state.moments.copy()
        steps = state.steps + 1
        gradient = (
            sums["gradient"] / sums["rows"]
            + _weight_decay_factors(network, config) * values
        )
        adam_step(values, moments, gradient, steps, lr, config.adam_epsilon)
    else:
        values, moments, steps = (
            sums[name] / sums["rows"] for name in ("values", "moments", "adam_steps")
        )
    model = state.model._replace(network=network.holding(values))
    metric_sums = {
        name: value for name, value in sums.items() if name not in _STATE_SUMS
    }
    metric_sums["penalty"] = sums["rows"] * _l2_penalty(
        _cast_network(state, config), config
    )
    epoch_sums = {
        name: state.tally.get(name, 0) + value for name, value in metric_sums.items()
    }
    return replace(state, model=model, moments=moments, steps=steps, tally=epoch_sums)


def _compute_metrics(
    config: TrainingConfig, sums: Sums, penalty: float, prefix: str = ""
) -> dict[str, float]:
    by_batch = config.loss_per_batch and "batches" in sums
    loss = (
        sums["batch_loss"] / sums["batches"]
        if by_batch
        else sums["loss"] / sums["rows"]
    )
    metrics = {"loss": loss + penalty, **config.objective.measures(sums)}
    return {prefix + name: float(value) for name, value in metrics.items()}


def run_epochs(
    blocks: Blocks, config: TrainingConfig, state: TrainingState
) -> Iterator[TrainingState]:
    """Train until the configured stopping condition is met, yielding the state after every round.

    Training metrics are collected during each round, using the L2 penalty of the weights at the start of that round.

    When an epoch is a single round, its validation job also trains the next epoch speculatively, at the learning rate
    that applies if there is no improvement. If validation leads to a different rate, that work is recomputed, so the
    result matches running training and validation sequentially.
    """
    speculative_sums: dict[float, Sums | None] = {}
    while not config.is_finished(state.history):
        epoch = len(state.history) + 1
        lr = config.next_rate(state.history)
        round_id = np.random.default_rng([config.seed, epoch]).permutation(
            blocks.rounds
        )[state.rounds_done]
        sums = speculative_sums.get(lr) or blocks.total(
            {TRAIN: _build_epoch_task(state, config, epoch, lr)}, round_id
        ).get(TRAIN)
        # By chance, the blocks of a very short round can all be empty.
        state = _apply_round_update(state, config, lr, sums) if sums else state
        state = replace(state, rounds_done=state.rounds_done + 1)
        if state.rounds_done == blocks.rounds:
            state, speculative_sums = _end_epoch(blocks, config, state, lr)
        yield state


def _end_epoch(
    blocks: Blocks, config: TrainingConfig, state: TrainingState, lr: float
) -> tuple[TrainingState, dict[float, Sums | None]]:
    """Validate and record an epoch. Return the new state and any speculative sums, keyed by learning rate."""
    epoch = len(state.history) + 1
    epoch_sums = state.tally
    speculative_sums = {}
    record = {
        **_compute_metrics(
            config, epoch_sums, epoch_sums["penalty"] / epoch_sums["rows"]
        ),
        "learning_rate": lr,
    }
    if blocks.has_validation:
        network = _cast_network(state, config)
        provisional_history = (*state.history, record)
        tasks = {VALIDATION: partial(_evaluate_block, network, config.objective)}
        speculative_lr = config.next_rate(provisional_history)
        if blocks.rounds == 1 and not config.is_finished(provisional_history):
            tasks[TRAIN] = _build_epoch_task(state, config, epoch + 1, speculative_lr)
        totals = blocks.total(tasks)
        speculative_sums = {speculative_lr: totals.get(TRAIN)}
        record = record | _compute_metrics(
            config, totals[VALIDATION], _l2_penalty(network, config), "val_"
        )
    history = (*state.history, record)
    best = state.model if config.best_epoch(history) == epoch else state.best
    return (
        replace(state, history=history, best=best, rounds_done=0, tally={}),
        speculative_sums,
    )
