"""Column expressions for set similarity, bitmasks and subset enumeration."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def jaccard(n_shared: Column, size1: Column, size2: Column) -> Column:
    """Compute the Jaccard similarity from the intersection and set sizes; null if both sets are empty."""
    return F.try_divide(n_shared, size1 + size2 - n_shared)


def array_jaccard(array1: Column, array2: Column) -> Column:
    """Compute the Jaccard similarity of two arrays, ignoring duplicate elements."""
    return F.try_divide(
        F.size(F.array_intersect(array1, array2)), F.size(F.array_union(array1, array2))
    )


def bit_mask(flags: list[Column]) -> Column:
    """Pack up to 63 flags into a bitmask, setting bit ``i`` when ``flags[i]`` is true."""
    return sum(
        (F.when(flag, 1 << i).otherwise(0) for i, flag in enumerate(flags)),
        F.lit(0).cast("long"),
    )


def subsets(items: Column) -> Column:
    """Return all non-empty subsets of a short, non-empty array, preserving element order."""
    masks = F.sequence(F.lit(1), F.pow(2, F.size(items)).cast("int") - 1)
    return F.transform(
        masks, lambda mask: F.filter(items, lambda _, i: F.getbit(mask, i) == 1)
    )
