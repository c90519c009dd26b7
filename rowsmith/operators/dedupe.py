"""Clean raw feeds that re-send rows.

Feeds re-send exact copies of rows, and now and then a key with different
values. ``rows_unique_by_key`` keeps one copy of each row and drops every row
of a key whose copies disagree, in one shuffle with map-side combining.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _agreement(df: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    """Per key: whether all its rows are identical, plus each column's value.

    All rows of a key are identical exactly when, for every column, the column
    is NULL in all of them, or non-NULL in all of them with equal minimum and
    maximum. Per-column counts, minimums and maximums are plain partial
    aggregates (hash-based for fixed-width columns), so a hot key is reduced
    map-side and never gathered in one task.
    """
    others = [c for c in df.columns if c not in keys]
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(others):
        aggs += [
            F.count(c).alias(f"_c{i}"),
            F.min(c).alias(f"_lo{i}"),
            F.max(c).alias(f"_hi{i}"),
        ]
    grouped = df.groupBy(*keys).agg(*aggs)
    same = F.lit(True)
    for i in range(len(others)):
        col_same = (F.col(f"_c{i}") == 0) | (
            (F.col(f"_c{i}") == F.col("_n")) & (F.col(f"_lo{i}") == F.col(f"_hi{i}"))
        )
        same = same & col_same
    return grouped.withColumn("_same", same), others


def rows_unique_by_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """One row per key, keeping only keys whose rows are all identical.

    Exact copies collapse to one row; a key carried by two or more different
    rows is left out entirely. One shuffle on the key with map-side combining.
    """
    keys = _keys(key)
    grouped, others = _agreement(df, keys)
    if not others:
        return df.select(*keys).distinct()
    kept = grouped.where("_same")
    return kept.select(*keys, *[F.col(f"_lo{i}").alias(c) for i, c in enumerate(others)]).select(*df.columns)


def conflicting_keys(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Keys carried by two or more different rows (exact copies do not count)."""
    keys = _keys(key)
    grouped, others = _agreement(df, keys)
    if not others:
        return df.select(*keys).where(F.lit(False))
    return grouped.where(~F.col("_same")).select(*keys)
