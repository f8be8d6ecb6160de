"""Helpers for the Arrow batches that a task is given."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def deduplicate_by_key(batch: pa.RecordBatch, key: str) -> pa.RecordBatch:
    """The first row with each value of a column. Null is a value, and whole numbers compare exactly beside it."""
    codes = batch[key].dictionary_encode(null_encoding="encode").indices
    return batch.take(np.unique(codes.to_numpy(), return_index=True)[1])
