"""Columns of vectors as whole-number matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """Whether the array column `vector` is present and all of its components are finite numbers."""
    infinite = F.lit(float("inf"))
    return F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite))


def matrix(column: pa.ListArray, size: int, scale: int = 1) -> np.ndarray:
    """One row for each vector of `column`: its components times `scale`, rounded down, then zeros up to `size`."""
    lengths = np.asarray(pc.list_value_length(column))
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(float) * scale).astype(np.int64)
    if (lengths == size).all():
        return values.reshape(len(lengths), size)
    rows = np.zeros((len(lengths), size), np.int64)
    rows[np.arange(size) < lengths[:, None]] = values
    return rows


def lists(rows: np.ndarray) -> pa.ListArray:
    """A list column with a list for each row of a matrix."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))
