"""Tables of vectors: which rows hold one, and their numbers as a matrix.

Vectors that are null or hold null or non-finite numbers are left out. Shorter vectors count as ending in
zeros, so that all have the length of the longest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: str) -> Column:
    """Whether a vector is there and holds finite numbers only."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.col(vector).isNotNull() & F.coalesce(F.forall(vector, number), F.lit(False))


def padded(table: DataFrame, vector: str) -> tuple[DataFrame, int]:
    """The rows with a usable vector, all vectors as long as the longest, and that length."""
    rows = table.where(finite(vector))
    size = rows.agg(F.max(F.size(vector))).first()[0] or 0
    zero = F.lit(0).cast(rows.schema[vector].dataType.elementType)
    return rows.withColumn(vector, F.concat(vector, F.array_repeat(zero, F.lit(size) - F.size(vector)))), size


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """Vectors of equal length as rows of double-precision numbers."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), size)
