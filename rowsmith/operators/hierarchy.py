"""Levels, heads and sizes in a hierarchy of any depth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reporting_lines(people: DataFrame, key: str, parent: str) -> DataFrame:
    """``key``, ``level``, ``head_id`` and ``reports`` of every row.

    Each row points to its parent. In every turn it takes over the pointer of the
    row it points to, so the distance covered doubles, and a row adds up the
    sizes of those that point to it. The number of turns is the logarithm of the
    depth, and each works on one row per person, whatever the depth.

    Rows that still point somewhere after as many steps as there are rows lead
    into a circle; those pointed to then are its members. All that lead into a
    circle report to each of its members.
    """
    known = people.select(F.col(key).alias("known"))
    lines = people.join(known, F.col(parent) == F.col("known"), "left").select(
        F.col(key).alias("id"),
        F.col("known").alias("up"),
        F.when(F.col("known").isNull(), 0).otherwise(1).cast("bigint").alias("steps"),
        F.when(F.col(parent).isNull(), F.col(key)).alias("head"),
        F.lit(1).cast("bigint").alias("size"),
        F.col(key).alias("least"),
    ).checkpoint()
    covered, total = 1, lines.count()
    while covered < 2 * total and not lines.where("up IS NOT NULL").isEmpty():
        above = lines.select(*[F.col(c).alias(f"next_{c}") for c in ("id", "up", "steps", "head", "least")])
        below = lines.where("up IS NOT NULL").groupBy(F.col("up").alias("of")).agg(F.sum("size").alias("more"))
        lines = (
            lines.join(above, F.col("up") == F.col("next_id"), "left")
            .join(below, F.col("id") == F.col("of"), "left")
            .select(
                "id",
                F.col("next_up").alias("up"),
                (F.col("steps") + F.coalesce("next_steps", F.lit(0))).alias("steps"),
                F.coalesce("head", "next_head").alias("head"),
                (F.col("size") + F.coalesce("more", F.lit(0))).alias("size"),
                F.least("least", "next_least").alias("least"),
            )
            .checkpoint()
        )
        covered *= 2
    into = lines.where("up IS NOT NULL").groupBy(F.col("up").alias("member")).agg(F.count("*").alias("n"))
    circles = into.join(lines, F.col("member") == F.col("id")).select("member", "least", "n")
    sizes = circles.groupBy("least").agg(F.sum("n").alias("whole"))
    members = circles.join(sizes, "least").select("member", "whole")
    return lines.join(members, F.col("id") == F.col("member"), "left").select(
        F.col("id").alias(key),
        F.when(F.col("head").isNotNull(), F.col("steps")).cast("int").alias("level"),
        F.col("head").alias("head_id"),
        (F.coalesce("whole", "size") - 1).alias("reports"),
    )
