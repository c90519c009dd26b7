"""Joining one fact per key to rows, when a few keys may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys with more than 1 / HOT_KEYS of all members travel by broadcast; there are fewer than HOT_KEYS.
HOT_KEYS = 10_000


def with_groups(rows: DataFrame, groups: DataFrame, key: str, members: str, spread: Column) -> DataFrame:
    """``rows`` with the columns of the row in ``groups`` that has their ``key``, null where there is none.

    ``groups`` is a stored table with one row per key, of which ``members`` says
    how many rows have it. The groups of the most common keys are broadcast: by
    their share of all members, fewer than ``HOT_KEYS`` can exist. Rows that
    found theirs go on under ``spread``, a value of the key's type that no key
    has, so no key gathers its rows in one task. Names must not clash.
    """
    total = groups.agg(F.sum(members)).first()[0] or 0
    common = F.col(members) * F.lit(HOT_KEYS) > F.lit(total)
    facts = [c for c in groups.columns if c != key]
    packed = F.struct(*facts)
    hot = groups.where(common).select(F.col(key).alias("_hot_key"), packed.alias("_hot"))
    rest = groups.where(~common).select(F.col(key).alias("_rest_key"), packed.alias("_rest"))
    marked = rows.join(F.broadcast(hot), F.col(key) == F.col("_hot_key"), "left")
    looked_up = F.when(F.col("_hot").isNull(), F.col(key)).otherwise(spread)
    joined = marked.withColumn("_looked_up", looked_up).join(rest, F.col("_looked_up") == F.col("_rest_key"), "left")
    found = F.coalesce("_hot", "_rest")
    return joined.select(*rows.columns, *[found[c].alias(c) for c in facts])
