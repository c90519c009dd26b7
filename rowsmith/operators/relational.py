"""Relational building blocks with SQL's NULL rules made explicit."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def not_in(left: DataFrame, left_col: str, right: DataFrame, right_col: str) -> DataFrame:
    """Rows of ``left`` whose ``left_col`` is ``NOT IN`` the values of ``right_col``.

    SQL's three-valued rule: if ``right`` is empty every left row qualifies; if
    it holds a NULL the answer is unknown for every row and nothing qualifies;
    otherwise a non-NULL left value qualifies when it is absent on the right.

    Spark plans a nullable ``NOT IN`` as a nested-loop join once the right side
    is too big to broadcast. Here one aggregate over the right side (a single
    row) decides the case, and an ordinary anti join, which the planner may
    shuffle or broadcast by measured size, does the rest.
    """
    values = right.select(F.col(right_col).alias("_v"))
    stats = values.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("_v").isNull()).alias("nulls"))
    n, nulls = stats.first()
    if n == 0:
        return left
    if nulls > 0:
        return left.where(F.lit(False))
    keys = values.where(F.col("_v").isNotNull()).distinct()
    return (
        left.where(F.col(left_col).isNotNull())
        .join(keys, F.col(left_col) == F.col("_v"), "left_anti")
    )


def rows_at_max(df: DataFrame, col: str) -> DataFrame:
    """Every row whose ``col`` equals the column's maximum, ties kept.

    NULLs are ignored by the maximum and never equal it. The one-row maximum is
    joined back on equality, a broadcast hash join of a side that is a single
    row by construction.
    """
    top = df.agg(F.max(col).alias("_max")).where(F.col("_max").isNotNull())
    return df.join(F.broadcast(top), F.col(col) == F.col("_max"), "inner").drop("_max")


def count_matches(
    parents: DataFrame,
    parent_key: str,
    children: DataFrame,
    child_key: str,
    count_name: str,
) -> DataFrame:
    """Each parent row with the number of child rows pointing at it, 0 included.

    Children are counted per key before the join (partial aggregation), so the
    join sees one row per key however skewed the children are.
    """
    counts = children.where(F.col(child_key).isNotNull()).groupBy(
        F.col(child_key).alias("_k")
    ).agg(F.count(F.lit(1)).alias(count_name))
    joined = parents.join(counts, F.col(parent_key) == F.col("_k"), "left").drop("_k")
    return joined.withColumn(count_name, F.coalesce(F.col(count_name), F.lit(0).cast("bigint")))


def when_true(predicate: Column) -> Column:
    """A predicate with NULL read as false, as a DELETE or UPDATE reads it."""
    return F.coalesce(predicate, F.lit(False))


def single_value(df: DataFrame, col: str) -> Any:
    """The value of ``col`` in the only row, as a scalar subquery gives it.

    None without rows; an error when there are several, whatever they hold.
    """
    rows = df.select(col).take(2)
    if len(rows) > 1:
        raise ValueError(f"more than one row where a single {col} was asked for")
    return rows[0][0] if rows else None
