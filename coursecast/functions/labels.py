"""Encoding and validation of the completion label."""

from __future__ import annotations

from coursecast.functions.sql import literal

# The two valid label values, ordered by class index.
NOT_COMPLETED = "Not Completed"
COMPLETED = "Completed"
CLASSES = (0, 1)


def encode_label(label: str) -> str:
    """Encode the label as 1 for completed, 0 for not completed, and null for any other value."""
    return f"CASE {label} WHEN {literal(COMPLETED)} THEN 1 WHEN {literal(NOT_COMPLETED)} THEN 0 END"


def is_unknown_label(label: str) -> str:
    """Check whether a label is non-null but not one of the two valid values."""
    return f"({label} IS NOT NULL AND {label} NOT IN ({literal(COMPLETED)}, {literal(NOT_COMPLETED)}))"
