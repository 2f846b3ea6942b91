"""Embedding columns as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of equal length in double precision."""
    if not len(column):
        return np.zeros((0, 0))
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.list_flatten(column).to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _usable(vector: Column, length: int) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (F.size(vector) == length) & finite & F.exists(vector, lambda x: x != 0)


def usable_vectors(table: DataFrame) -> tuple[DataFrame, int]:
    """``vec_id`` and ``embedding`` of the rows that can be compared, and the length of a vector.

    Null and zero vectors, vectors with a null or non-finite component, vectors of another length than
    most, and rows without a ``vec_id`` cannot.
    """
    table = table.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"))
    length = table.where("size(embedding) > 0").agg(F.mode(F.size("embedding"), True)).first()[0] or 0
    return table.where(F.col("vec_id").isNotNull() & F.coalesce(_usable(F.col("embedding"), length), F.lit(False))), \
        length


def sample_matrix(vectors: DataFrame, rows: int) -> np.ndarray:
    """About ``rows`` vectors (and never over twice as many), drawn by a hash of their id and sorted by it."""
    share = min(1.0, rows / max(1, vectors.count()))
    drawn = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_003)) < share * 1_000_003).limit(2 * rows)
    return matrix(drawn.toArrow().sort_by("vec_id").column("embedding"))
