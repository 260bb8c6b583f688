"""Vector columns as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def sound(column: str) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    return F.col(column).isNotNull() & F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))


def padded(column: pa.Array, width: int, fill: int = 0) -> np.ndarray:
    """A column of whole-number lists as a matrix; shorter lists end in ``fill``."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    out = np.full((len(column), width), fill, np.int64)
    out[np.arange(width) < np.asarray(column.value_lengths())[:, None]] = column.flatten().to_numpy()
    return out
