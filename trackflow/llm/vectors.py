"""Checks and packing of embedding columns."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_complete(vector: str) -> Column:
    """Whether a vector is not null and all its components are finite numbers."""
    largest = F.lit(1.7976931348623157e308)
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x.cast("double")) <= largest), F.lit(False))), F.lit(False))


def common_length(vectors: DataFrame, vector: str) -> int:
    """The most frequent length of the complete vectors, the smaller of equally frequent ones."""
    row = (vectors.filter(is_complete(vector)).groupBy(F.size(vector).alias("length")).count()
           .orderBy(F.desc("count"), "length").first())
    return row["length"] if row else 0


def matrix(packed, length: int, kind: str = "<f8") -> np.ndarray:
    """Rows of packed numbers as a matrix."""
    return np.frombuffer(b"".join(packed), kind).reshape(-1, length)
