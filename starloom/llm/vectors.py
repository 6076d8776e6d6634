"""Vectors of one width with finite components only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scaled(vector: Column, factor: int) -> Column:
    """floor(factor * x) of each component as a whole number; null if any component is null or not finite."""
    values = F.transform(vector, lambda x: x.cast("double"))
    fine = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(fine, F.transform(values, lambda x: F.floor(x * factor)))


def common_width(vectors: DataFrame, vector_col: str) -> int:
    """The number of components that most vectors have, the greater of two equally common ones; 0 without vectors."""
    widths = vectors.where(F.col(vector_col).isNotNull()).groupBy(F.size(vector_col).alias("width")).count()
    most = widths.agg(F.max(F.struct("count", "width"))["width"]).first()[0]
    return most or 0
