"""Cutting sorted keys into slices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def slice_of(key: Column, bounds: list, low: int = 0) -> Column:
    """Number of the sorted ``bounds`` not above ``key``, found by halving."""
    if not bounds:
        return F.lit(low)
    mid = len(bounds) // 2
    return F.when(key < bounds[mid], slice_of(key, bounds[:mid], low)).otherwise(slice_of(key, bounds[mid + 1 :], low + mid + 1))
