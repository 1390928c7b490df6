"""Embedding vectors as whole numbers, so that sums and products of them are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 256


def usable(vector: str = "embedding") -> Column:
    """True for a vector that is not NULL or empty and has only finite components."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def whole_numbers(vector: str = "embedding", scale: int = SCALE) -> Column:
    """Every component times ``scale``, rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("long"))


def usual_size(vectors: DataFrame, column: str = "x") -> int:
    """The length that most vectors have (the larger one of a tie); 0 without vectors."""
    sizes = vectors.groupBy(F.size(column).alias("size")).count()
    first = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return first["size"] if first else 0


def matrix(column: pa.Array) -> np.ndarray:
    """A list column of equally long vectors as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
