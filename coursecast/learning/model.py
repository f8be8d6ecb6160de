"""A neural network bundled with its input preprocessing and output scaling."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coursecast.learning.network import Network


class Input(NamedTuple):
    """A standardized input feature: either a numeric value or a string's index in ``vocabulary``.

    If ``is_coded`` is set, the feature is categorical and its vocabulary, which can be any size, is stored in a table
    alongside the model. The network receives it already encoded, in a feature vector.
    """

    name: str
    vocabulary: Sequence[str] | None
    fill: float
    mean: float
    scale: float
    is_coded: bool = False

    def numbers(self, column: pa.Array) -> np.ndarray:
        """Encode a column as floats, using NaN for nulls and -1 for out-of-vocabulary strings."""
        if self.vocabulary is not None:
            indices = pc.index_in(
                column, value_set=pa.array(self.vocabulary, column.type)
            ).fill_null(-1)
            column = pc.if_else(column.is_valid(), indices, None)
        elif self.is_coded or column.type in (pa.string(), pa.large_string()):
            raise TypeError(
                f"The model holds no vocabulary for {self.name!r}: code the text first."
            )
        return column.cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False)


class Output(NamedTuple):
    """An output-layer unit. ``value * scale + mean`` converts its value back to the target's original scale."""

    name: str
    mean: float = 0.0
    scale: float = 1.0


class Model(NamedTuple):
    """A network with the input and output metadata needed for inference."""

    name: str
    inputs: tuple[Input, ...]
    network: Network
    outputs: tuple[Output, ...]

    def input_columns(self, vector_col: str | None = None) -> list[str]:
        """Return the columns to read: one per feature, or a single ``vector_col`` with all features already encoded."""
        return [vector_col] if vector_col else [feature.name for feature in self.inputs]

    def input_matrix(
        self, batch: pa.RecordBatch | pa.Table, vector_col: str | None = None
    ) -> np.ndarray:
        """Build the standardized feature matrix for a batch, imputing missing values."""
        if vector_col:
            raw = (
                pc.list_flatten(batch[vector_col])
                .to_numpy(zero_copy_only=False)
                .reshape(len(batch), len(self.inputs))
            )
        else:
            raw = np.column_stack(
                [feature.numbers(batch[feature.name]) for feature in self.inputs]
            )
        fill_values, mean, scale = np.array(
            [(feature.fill, feature.mean, feature.scale) for feature in self.inputs]
        ).T
        return (np.where(np.isfinite(raw), raw, fill_values) - mean) / scale
