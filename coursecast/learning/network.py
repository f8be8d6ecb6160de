"""Per-task NumPy kernels: forward and backward passes of a ReLU network, and the Adam update."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial
from operator import setitem
from typing import NamedTuple

import numpy as np

BATCH_NORM_EPSILON = 1e-3
BATCH_NORM_MOMENTUM = 0.99
ADAM_BETAS = (0.9, 0.999)
_BETAS_BY_TYPE = {
    np.dtype(dtype): [np.array(beta, dtype) for beta in ADAM_BETAS]
    for dtype in ("float32", "float64")
}
_TILE_SIZE = 256
_CACHE_LINE_BYTES = 64
_DRAW_BUFFER_SIZE = 1 << 15
# OpenBLAS repacks both matrices when a matmul exceeds _FEW_TERMS multiply-adds, which can double the runtime. If the
# right operand is a transposed view, it also repacks when the output exceeds _FEW_RESULTS elements.
_FEW_TERMS, _FEW_RESULTS = 1_000_000, 1_200

# Layer parameter names. weights[i][j] connects input j to unit i; the last four belong to batch normalization.
PARAMETERS = ("weights", "bias", "gamma", "beta", "moving_mean", "moving_var")

Layer = dict[str, np.ndarray]
LossGradient = Callable[[np.ndarray], np.ndarray]
# An in-place NumPy call with all operands already bound.
_Op = Callable[[], object]


class Network(NamedTuple):
    """Network parameters flattened into one vector, so gradients and averages reduce to vector sums."""

    shapes: tuple[dict[str, tuple[int, ...]], ...]
    values: np.ndarray

    @classmethod
    def of(cls, layers: Sequence[Layer]) -> Network:
        shapes = tuple(
            {name: array.shape for name, array in layer.items()} for layer in layers
        )
        return cls(
            shapes,
            np.concatenate(
                [array.ravel() for layer in layers for array in layer.values()]
            ),
        )

    def holding(self, values: np.ndarray) -> Network:
        return self._replace(values=values)

    def zeros(self) -> Network:
        return self.holding(np.zeros_like(self.values))

    def layers(self) -> list[Layer]:
        """Return the parameters by layer and name, as writable views of ``values``."""
        end_offsets = np.cumsum(
            [math.prod(shape) for layer in self.shapes for shape in layer.values()]
        )
        views = iter(np.split(self.values, end_offsets))
        return [
            {name: next(views).reshape(shape) for name, shape in layer.items()}
            for layer in self.shapes
        ]


def aligned_copy(array: np.ndarray) -> np.ndarray:
    """Return a copy with each row aligned to a cache line for faster access."""
    items_per_line = _CACHE_LINE_BYTES // array.itemsize
    row_length = array.shape[-1]
    shape = (*array.shape[:-1], row_length + -row_length % items_per_line)
    buffer = np.empty(math.prod(shape) + items_per_line, array.dtype)
    offset = -buffer.ctypes.data % _CACHE_LINE_BYTES // array.itemsize
    aligned = buffer[offset : offset + math.prod(shape)].reshape(shape)[
        ..., :row_length
    ]
    aligned[:] = array
    return aligned


def _affine(layer: Layer, x: np.ndarray) -> np.ndarray:
    h = x @ layer["weights"].T
    h += layer["bias"]
    return h


def forward(layers: Sequence[Layer], inputs: np.ndarray) -> np.ndarray:
    """Run the forward pass in inference mode, without dropout and with the moving batch norm statistics.

    Rows are processed in fixed-size tiles. This keeps them in cache and makes each row's floating-point rounding
    independent of the batch size.
    """
    dtype = np.result_type(inputs, layers[0]["weights"])
    hidden = [
        _allocate_buffer(_TILE_SIZE, len(layer["bias"]), dtype) for layer in layers[:-1]
    ]
    scales = [
        _batch_norm_scale(layer) if "gamma" in layer else None for layer in layers[:-1]
    ]
    # np.maximum is several times faster with an array of zeros than with the scalar 0.
    zeros = np.zeros(max((h.size for h in hidden), default=0), dtype)
    outputs = np.empty((len(inputs), len(layers[-1]["bias"])), dtype)
    for start in range(0, len(inputs), _TILE_SIZE):
        tile = inputs[start : start + _TILE_SIZE]
        x = (
            tile
            if len(tile) == _TILE_SIZE
            else np.pad(tile, ((0, _TILE_SIZE - len(tile)), (0, 0)))
        )
        for layer, h, scale in zip(layers, hidden, scales):
            x = np.matmul(x, layer["weights"].T, h)
            x += layer["bias"]
            np.maximum(x, zeros[: x.size].reshape(x.shape), out=x)
            if scale is not None:
                x -= layer["moving_mean"]
                x *= scale
                x += layer["beta"]
        outputs[start : start + _TILE_SIZE] = _affine(layers[-1], x)[: len(tile)]
    return outputs


def _batch_norm_scale(layer: Layer) -> np.ndarray:
    return layer["gamma"] / np.sqrt(layer["moving_var"] + BATCH_NORM_EPSILON)


class RandomBuffer:
    """Buffer of the raw 32-bit words behind a generator's next floats, prefetched at least ``ahead`` at a time."""

    def __init__(
        self, rng: np.random.Generator, ahead: int = _DRAW_BUFFER_SIZE
    ) -> None:
        self.bits, self.ahead = rng.bit_generator, ahead
        # The generator produces words in pairs and may still have one cached.
        self.words = rng.integers(
            1 << 32, size=self.bits.state["has_uint32"], dtype=np.uint32
        )

    def at_least(self, threshold: np.ndarray, count: int) -> np.ndarray:
        """Consume the next ``count`` words and return a mask of those at or above ``threshold``."""
        buffered, self.words = self.words[:count], self.words[count:]
        if len(buffered) == count:
            return buffered >= threshold
        mask = np.empty(count, bool)
        num_missing = count - len(buffered)
        new_words = self.bits.random_raw(
            math.ceil(max(num_missing, self.ahead) / 2)
        ).view(np.uint32)
        np.greater_equal(buffered, threshold, mask[: len(buffered)])
        np.greater_equal(new_words[:num_missing], threshold, mask[len(buffered) :])
        self.words = new_words[num_missing:]
        return mask


RandomSource = np.random.Generator | RandomBuffer


def _as_random_buffer(rng: RandomSource) -> RandomBuffer:
    return rng if isinstance(rng, RandomBuffer) else RandomBuffer(rng, ahead=0)


def _dropout_threshold(dropout: float) -> np.ndarray:
    """Return the smallest 32-bit word that maps to a uniform float of at least ``dropout``."""
    return np.array(math.ceil(float(np.float32(dropout)) * 2**24) << 8, np.uint32)


def sample_dropout_mask(
    shape: tuple[int, ...], dropout: float, rng: RandomSource
) -> np.ndarray:
    """Sample a mask of the units to keep. Comparing raw random bits avoids converting them to floats."""
    return (
        _as_random_buffer(rng)
        .at_least(_dropout_threshold(dropout), math.prod(shape))
        .reshape(shape)
    )


def _allocate_buffer(rows: int, units: int, dtype: np.dtype) -> np.ndarray:
    return aligned_copy(np.zeros(rows * units, dtype)).reshape(rows, units)


def _copy_to_buffer(matrix: np.ndarray) -> np.ndarray:
    return aligned_copy(matrix.ravel()).reshape(matrix.shape)


def _constants(like: np.ndarray, *scalars: float) -> list[np.ndarray]:
    """Convert scalars to arrays once, since NumPy's per-call conversion costs as much as a short vector operation."""
    return [np.array(scalar, like.dtype) for scalar in scalars]


class _ReluDropout:
    """In-place ReLU and dropout on ``h``, fused into one multiplier that ``undo`` reuses to backpropagate ``grad_h``."""

    def __init__(self, h: np.ndarray, grad_h: np.ndarray, dropout: float) -> None:
        self.h = h.reshape(-1)
        self.dropout = dropout
        self.least = _dropout_threshold(dropout)
        self.factor, self.active = (
            aligned_copy(np.zeros(h.size, dtype)) for dtype in (h.dtype, bool)
        )
        self.active_bytes = self.active.view(np.uint8)
        self.zero, self.boost = _constants(h, 0, 1 / (1 - dropout))
        grad_h = grad_h.reshape(-1)
        self.undo = partial(np.multiply, grad_h, self.factor, grad_h)

    def apply(self, random_buffer: RandomBuffer) -> None:
        h = self.h
        active = self.active
        factor = self.factor
        np.greater(h, self.zero, active)
        if self.dropout:
            active &= random_buffer.at_least(self.least, len(h))
        factor[...] = self.active_bytes
        if self.dropout:
            factor *= self.boost
        h *= factor


class _ReluBatchNormDropout:
    """In-place ReLU, batch normalization and dropout on ``h``."""

    def __init__(
        self,
        h: np.ndarray,
        grad_h: np.ndarray,
        dropout: float,
        layer: Layer,
        gradient: Layer,
    ) -> None:
        self.h = h
        self.slope = grad_h
        self.dropout = dropout
        self.layer = layer
        self.gradient = gradient
        self.relu = _ReluDropout(h, grad_h, 0)
        self.ones = np.ones(len(h), h.dtype)
        self.least = _dropout_threshold(dropout)
        self.standardized, self.kept = (
            _allocate_buffer(*h.shape, h.dtype) for _ in range(2)
        )
        self.rows, self.boost = _constants(h, len(h), 1 / (1 - dropout))
        self.pace, self.epsilon = _constants(
            h, 1 - BATCH_NORM_MOMENTUM, BATCH_NORM_EPSILON
        )

    def apply(self, random_buffer: RandomBuffer) -> None:
        h, layer = self.h, self.layer
        self.relu.apply(random_buffer)
        mean = self.ones.dot(h) / self.rows
        h -= mean
        variance = self.ones.dot(np.square(h, self.standardized)) / self.rows
        layer["moving_mean"] += self.pace * (mean - layer["moving_mean"])
        layer["moving_var"] += self.pace * (variance - layer["moving_var"])
        inv_std = np.reciprocal(np.sqrt(variance + self.epsilon))
        np.multiply(h, inv_std, self.standardized)
        self.gain = layer["gamma"] * inv_std
        h *= self.gain
        h += layer["beta"]
        if self.dropout:
            self.kept[...] = (
                random_buffer.at_least(self.least, h.size)
                .reshape(h.shape)
                .view(np.uint8)
            )
            self.kept *= self.boost
            h *= self.kept

    def undo(self) -> None:
        """Backpropagate the gradient ``self.slope`` through ``apply`` in place. Overwrites ``h`` as scratch space."""
        grad_h, gradient = self.slope, self.gradient
        if self.dropout:
            grad_h *= self.kept
        self.ones.dot(grad_h, gradient["beta"])
        self.ones.dot(np.multiply(grad_h, self.standardized, self.h), gradient["gamma"])
        grad_h -= gradient["beta"] / self.rows
        self.standardized *= gradient["gamma"] / self.rows
        grad_h -= self.standardized
        grad_h *= self.gain
        self.relu.undo()


def _choose_tile_size(rows: int, weights: np.ndarray) -> int:
    """Return the rows per matmul: one tile if the batch splits evenly and tiling avoids repacking, else all rows."""
    should_tile = (
        rows % _TILE_SIZE == 0
        and _TILE_SIZE * weights.size <= _FEW_TERMS < rows * weights.size
    )
    return _TILE_SIZE if should_tile else rows


def _split_into_tiles(matrix: np.ndarray) -> np.ndarray:
    return matrix.reshape(-1, _TILE_SIZE, matrix.shape[1])


def _build_matmul_op(x: np.ndarray, weights: np.ndarray, out: np.ndarray) -> _Op:
    if _choose_tile_size(len(x), weights) == len(x):
        return partial(x.dot, weights, out)
    return partial(np.matmul, _split_into_tiles(x), weights, _split_into_tiles(out))


def _build_gradient_ops(
    x: np.ndarray, grad_h: np.ndarray, gradient: np.ndarray
) -> list[_Op]:
    """Build the ops that compute a layer's weight ``gradient`` from its inputs and output gradient."""
    if _choose_tile_size(len(x), gradient) == len(x):
        return [partial(grad_h.T.dot, x, gradient)]
    total, *rest = tile_grads = _copy_to_buffer(
        np.zeros((len(x) // _TILE_SIZE, *gradient.T.shape), x.dtype)
    )
    return [
        partial(
            np.matmul, _split_into_tiles(x).mT, _split_into_tiles(grad_h), tile_grads
        ),
        *(partial(np.add, total, tile_grad, total) for tile_grad in rest),
        partial(setitem, gradient, ..., total.T),
    ]


def _build_affine_ops(
    layer: Layer, x: np.ndarray, h: np.ndarray, fixed: bool
) -> list[_Op]:
    """Build the affine ops from ``x`` to ``h``, copying the bias per row and, where faster, the transposed weights."""
    bias = (
        _copy_to_buffer(np.tile(layer["bias"], (len(h), 1)))
        if fixed
        else _allocate_buffer(*h.shape, h.dtype)
    )
    weights = layer["weights"].T
    refresh_ops = [partial(setitem, bias, ..., layer["bias"])]
    if (
        h.size > _FEW_RESULTS
        and _choose_tile_size(len(h), weights) * weights.size <= _FEW_TERMS
    ):
        weights = _copy_to_buffer(weights)
        refresh_ops.append(partial(setitem, weights, ..., layer["weights"].T))
    return [
        *([] if fixed else refresh_ops),
        _build_matmul_op(x, weights, h),
        partial(np.add, h, bias, h),
    ]


class TrainingPass:
    """Reusable ``backpropagate`` for batches of ``rows`` rows, with preallocated buffers.

    On small batches, looking up a NumPy call's operands costs as much as the call, so they are also bound up front. If
    the layers are ``fixed`` across batches, the working copies of their parameters are not refreshed.
    """

    def __init__(
        self,
        layers: Sequence[Layer],
        gradients: Sequence[Layer],
        rows: int,
        dropout: Sequence[float],
        fixed: bool,
    ) -> None:
        dtype = layers[0]["weights"].dtype
        widths = [len(layer["bias"]) for layer in layers]
        activations = [
            _allocate_buffer(rows, width, dtype)
            for width in (layers[0]["weights"].shape[1], *widths)
        ]
        self.inputs, *hidden, self.outputs = activations
        # Without batch norm, activations are no longer needed once their gradient is computed, so the buffer is reused.
        output_grads = [
            _allocate_buffer(*h.shape, dtype) if "gamma" in layer else h
            for h, layer in zip(activations[1:], layers)
        ]
        activation_layers = [
            (
                _ReluBatchNormDropout(h, grad_h, rate, layer, gradient)
                if "gamma" in layer
                else _ReluDropout(h, grad_h, rate)
            )
            for h, grad_h, rate, layer, gradient in zip(
                hidden,
                output_grads[:-1],
                dropout,
                layers[:-1],
                gradients[:-1],
                strict=True,
            )
        ]
        affine_ops = [
            _build_affine_ops(layer, x, h, fixed)
            for layer, x, h in zip(layers, activations, activations[1:])
        ]
        self.forwards = list(zip(affine_ops, [*activation_layers, None]))
        self.backwards = []
        ones = np.ones(rows, dtype)
        for i in reversed(range(len(layers))):
            grad_h, gradient = output_grads[i], gradients[i]
            self.backwards.extend(
                _build_gradient_ops(activations[i], grad_h, gradient["weights"])
            )
            self.backwards.append(partial(ones.dot, grad_h, gradient["bias"]))
            if i > 0:
                self.backwards.append(
                    _build_matmul_op(grad_h, layers[i]["weights"], output_grads[i - 1])
                )
                self.backwards.append(activation_layers[i - 1].undo)

    def run(
        self, inputs: np.ndarray, loss_gradient: LossGradient, rng: RandomSource
    ) -> np.ndarray:
        self.inputs[...], random_buffer = inputs, _as_random_buffer(rng)
        for ops, activation_layer in self.forwards:
            for op in ops:
                op()
            if activation_layer:
                activation_layer.apply(random_buffer)
        outputs = self.outputs.copy()
        self.outputs[...] = loss_gradient(outputs)
        for op in self.backwards:
            op()
        return outputs


def backpropagate(
    layers: Sequence[Layer],
    gradients: Sequence[Layer],
    inputs: np.ndarray,
    loss_gradient: LossGradient,
    dropout: Sequence[float],
    rng: RandomSource,
) -> np.ndarray:
    """Run one training pass over a batch: fill ``gradients``, update the moving statistics and return the outputs."""
    return TrainingPass(layers, gradients, len(inputs), dropout, fixed=False).run(
        inputs, loss_gradient, rng
    )


def adam_step(
    params: np.ndarray,
    moments: Sequence[np.ndarray],
    gradient: np.ndarray,
    step: float,
    rate: float,
    epsilon: float,
) -> None:
    """Apply Adam update number ``step`` in place (Kingma and Ba, 2015). Overwrites ``gradient`` as scratch space."""
    (first_moment, second_moment), (beta_1, beta_2) = moments, ADAM_BETAS
    # The moments are stored as decayed sums. Dividing by the decayed count gives bias-corrected means.
    first_count = (1 - beta_1**step) / (1 - beta_1)
    second_count = (1 - beta_2**step) / (1 - beta_2)
    first_decay, second_decay = _BETAS_BY_TYPE.get(first_moment.dtype, ADAM_BETAS)
    first_moment *= first_decay
    first_moment += gradient
    np.square(gradient, gradient)
    second_moment *= second_decay
    second_moment += gradient
    np.sqrt(second_moment, gradient)
    gradient += np.array(epsilon * math.sqrt(second_count), gradient.dtype)
    np.divide(first_moment, gradient, gradient)
    gradient *= np.array(rate * math.sqrt(second_count) / first_count, gradient.dtype)
    params -= gradient


def flush_tiny_values(params: np.ndarray, moments: np.ndarray) -> None:
    """Zero out, in place, parameters and moments that are too small to affect any output.

    The weights and moments of a dead unit decay at every step. They would otherwise get stuck as subnormal floats,
    which CPUs process many times more slowly.
    """
    smallest_normal = float(np.finfo(params.dtype).smallest_normal)
    for vector, exponent in zip((params, *moments), (1 / 3, 2 / 3, 0.9)):
        vector *= np.abs(vector) >= smallest_normal**exponent
