"""Arithmetic on short vectors stored as array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: Column, right: Column) -> Column:
    products = F.zip_with(left, right, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)


def l2_normalize(vector: Column) -> Column:
    """Scale a vector to unit length, returning null for a zero vector."""
    return F.aggregate(
        vector,
        F.lit(0.0),
        lambda acc, x: acc + x.cast("double") * x,
        lambda squared_norm: F.when(
            squared_norm > 0, F.transform(vector, lambda x: x / F.sqrt(squared_norm))
        ),
    )
