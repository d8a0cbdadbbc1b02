"""Vectors of floats turned into vectors of integers, for results that are exact in any order of summing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST = 1 << 27  # sums of squares over hundreds of components still fit into a long


def finite(vector: Column) -> Column:
    """Whether a vector is there and every component is a finite number."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad, F.lit(False))


def scaled(vector: Column, scale: int) -> Column:
    """Each component x as the integer floor(scale x x); the job ends with an error where one is beyond 2^27."""
    def whole(x: Column) -> Column:
        value = F.floor(x.cast("double") * scale)
        return F.when(F.abs(value) < MOST, value).otherwise(F.raise_error(F.lit("component too large for exact sums"))).cast("int")

    return F.transform(vector, whole)


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Arrays of one length as the rows of a matrix of longs."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().astype(np.int64).reshape(len(column), -1)


def most_common_size(vectors: DataFrame, vector: str) -> int | None:
    """The number of components that most vectors have, the smaller one if two are as common; None without vectors."""
    size = vectors.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), "size").first()
    return size and size["size"]
