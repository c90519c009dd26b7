"""Intermediate tables in the shared folder, and joins against sides of checked size."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.session import checkpoint_root

# Size up to which a side of a join is sent to every executor.
BROADCAST_BYTES = 100_000_000


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as a table beside the checkpoints and read back.

    It is computed once, however often it is used, and survives lost executors.
    """
    folder = f"{checkpoint_root(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def small_side(table: DataFrame) -> DataFrame:
    """A stored table marked for broadcast if it takes at most ``BROADCAST_BYTES``.

    A larger one is returned as it is, and Spark shuffles both sides of the join.
    The size counts 16 bytes a column and row, the characters of strings and 8
    bytes for each element of an array.
    """
    size = F.lit(16 * len(table.columns))
    for name, kind in table.dtypes:
        if kind == "string":
            size += F.coalesce(F.length(name), F.lit(0))
        elif kind.startswith("array"):
            size += F.coalesce(F.size(name), F.lit(0)) * 8
    total = table.agg(F.sum(size.cast("long"))).first()[0] or 0
    return F.broadcast(table) if total <= BROADCAST_BYTES else table
