"""Embedding columns as integer vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_usable(column: str) -> Column:
    """True for a vector with at least one component, all of them finite numbers."""
    unusable = F.exists(column, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.coalesce((F.size(column) > 0) & ~unusable, F.lit(False))


def to_integers(column: str, scale: int, offset: int = 0) -> Column:
    """Each component ``c`` as the integer ``floor(scale * c) + offset``."""
    return F.transform(column, lambda c: (F.floor(c.cast("double") * scale) + offset).cast("long"))


def matrix_of(vectors: pa.Array, width: int, missing: int = 0) -> np.ndarray:
    """A list column as a matrix of ``width`` columns; shorter rows end in ``missing``."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(-1, width)
    matrix = np.full((len(lengths), width), missing, values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix
