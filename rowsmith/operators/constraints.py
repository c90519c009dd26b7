"""Constraint checks that return the offending rows instead of raising.

Parquet tables enforce no keys, references or checks, so these operators state
each rule as a query. Every check is one scan plus at most one shuffle, and a
rule is enforced by refusing a write when its check is not empty.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows whose keys one task holds in memory, on average.
ROWS_PER_TASK = 1_000_000


def key_breaches(df: DataFrame, key: Column | str) -> DataFrame:
    """Key values that are NULL or carried by more than one row, with row counts.

    Columns: key_value, row_count. Exact copies count as separate rows. The
    count is a partial aggregation, so a hot key costs no more than a cold one.
    """
    k = F.col(key) if isinstance(key, str) else key
    counts = df.groupBy(k.alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where(F.col("key_value").isNull() | (F.col("row_count") > 1))


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``NOT NULL``: rows holding NULL in each column, zero counts included.

    One pass computes every count; the one-row result is unpivoted.
    Columns: column_name, null_rows.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], list(columns), "column_name", "null_rows")


def check_breaches(df: DataFrame, predicate: Column) -> DataFrame:
    """``CHECK(p)``: rows where ``p`` is false. A NULL result passes."""
    return df.where(predicate == F.lit(False))


def orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """``FOREIGN KEY``: child rows whose non-NULL reference has no parent row.

    An anti join against the distinct parent keys; the planner broadcasts the
    parent side only when its measured size allows it.
    """
    keys = parent.select(F.col(parent_col).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    return child.where(F.col(child_col).isNotNull()).join(
        keys, F.col(child_col) == F.col("_pk"), "left_anti"
    )


def orphan_counts(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Missing parent keys with the number of child rows carrying each.

    Children are aggregated per key before the anti join, so the join sees one
    row per distinct reference. Large tables are dealt over as many tasks as their
    rows need: left alone, Spark merges partitions by compressed size, and keys
    in rising order compress to almost nothing. Columns: key_value, row_count.
    """
    refs = child.where(F.col(child_col).isNotNull()).select(F.col(child_col).alias("key_value"))
    keys = parent.select(F.col(parent_col).alias("_pk")).where(F.col("_pk").isNotNull())
    tasks = 1 + child.select(F.lit(1)).union(parent.select(F.lit(1))).count() // ROWS_PER_TASK
    if tasks > 1:
        refs, keys = refs.repartition(tasks, "key_value"), keys.repartition(tasks, "_pk")
    counts = refs.groupBy("key_value").agg(F.count(F.lit(1)).alias("row_count"))
    return counts.join(keys.distinct(), F.col("key_value") == F.col("_pk"), "left_anti")


def length_breaches(df: DataFrame, key: str, limits: dict[str, int]) -> DataFrame:
    """``VARCHAR(n)``: values longer than their column's limit, in characters.

    One scan checks every column: each row yields an array of its breaches,
    which is filtered and exploded. Columns: column_name, row_key, length.
    """
    checks = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.length(F.col(c)).alias("length"), F.lit(n).alias("limit"))
            for c, n in limits.items()
        ]
    )
    over = F.filter(checks, lambda s: s["length"] > s["limit"])
    return (
        df.select(F.col(key).alias("row_key"), F.explode(over).alias("_b"))
        .select("_b.column_name", "row_key", "_b.length")
    )


def blocked_deletes(
    targets: DataFrame,
    key: str,
    children: dict[str, tuple[DataFrame, str]],
) -> DataFrame:
    """Target rows still referenced by children, which a restrict rule protects.

    ``children`` maps a child table name to (rows, referencing column). Child
    references are counted per key before joining to the distinct target keys.
    Columns: ``key``, child_table, child_rows.
    """
    target_keys = targets.select(F.col(key).alias("_t")).where(F.col("_t").isNotNull()).distinct()
    parts = []
    for name, (rows, col) in children.items():
        counts = (
            rows.where(F.col(col).isNotNull())
            .groupBy(F.col(col).alias(key))
            .agg(F.count(F.lit(1)).alias("child_rows"))
            .withColumn("child_table", F.lit(name))
        )
        parts.append(counts.join(target_keys, F.col(key) == F.col("_t"), "left_semi"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(key, "child_table", "child_rows")
