"""Embedding vectors as whole numbers, so that sums and products are exact on every machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_components(vector: str, scale: int) -> Column:
    """Each component x of a vector as the integer floor(``scale`` * x); null for a vector with a null or non-finite one."""
    value = lambda x: x.cast("double")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(value(x)) < float("inf"), F.lit(False)))  # NaN is above infinity
    return F.when(finite, F.transform(vector, lambda x: F.floor(value(x) * scale)))


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` integers; a shorter one ends in zeros, and a longer one is cut."""
    values, begin = vectors.flatten().to_numpy(zero_copy_only=False), np.cumsum([0, *vectors.value_lengths().to_pylist()])
    if len(values) == len(vectors) * width and (np.diff(begin) == width).all():
        return values.reshape(len(vectors), width)
    rows = np.zeros((len(vectors), width), np.int64)
    for row, a, b in zip(rows, begin[:-1], begin[1:], strict=True):
        row[:min(width, b - a)] = values[a:min(b, a + width)]
    return rows


def collected(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """A column of a few vectors on the driver as a matrix, by default as wide as the longest."""
    joined = pa.concat_arrays(vectors.chunks) if vectors.num_chunks else pa.array([], vectors.type)
    return matrix(joined, max(joined.value_lengths().to_pylist(), default=0) if width is None else width)
