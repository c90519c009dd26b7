"""Schema changes on populated tables, defaults and identity columns."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType


def _find(df: DataFrame, name: str) -> str:
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    raise ValueError(f"column {name!r} does not exist; columns are {df.columns}")


def add_columns(df: DataFrame, columns: dict[str, DataType | str]) -> DataFrame:
    """``ALTER TABLE t ADD c type, ..``: new columns after the old ones, NULL in every row."""
    for name in columns:
        if any(c.lower() == name.lower() for c in df.columns):
            raise ValueError(f"column {name!r} already exists")
    return df.withColumns({name: F.lit(None).cast(t) for name, t in columns.items()})


def drop_column(df: DataFrame, name: str) -> DataFrame:
    """``ALTER TABLE t DROP COLUMN c``; an unknown name is an error, not a no-op."""
    return df.drop(_find(df, name))


def change_column_type(df: DataFrame, name: str, new_type: DataType | str) -> DataFrame:
    """``ALTER TABLE t ALTER COLUMN c type``.

    Decimals become integers by dropping the fraction toward zero; a value
    that does not fit the new type is an error (ANSI cast).
    """
    col = _find(df, name)
    return df.withColumn(col, F.col(col).cast(new_type))


def apply_defaults(batch: DataFrame, schema: StructType, defaults: dict[str, Any]) -> DataFrame:
    """Fill columns the batch omits: with their declared default, else NULL.

    A default fills only an omitted column. A column the batch carries keeps
    its values, explicit NULLs included.
    """
    present = {c.lower(): c for c in batch.columns}
    cols = []
    for f in schema.fields:
        source = present.get(f.name.lower())
        if source is not None:
            value = F.col(source)
        elif f.name in defaults:
            value = F.lit(defaults[f.name])
        else:
            value = F.lit(None)
        cols.append(value.cast(f.dataType).alias(f.name))
    return batch.select(*cols)


def assign_identity(
    df: DataFrame,
    order_by: Sequence[str],
    column: str,
    seed: int = 1,
    last_issued: int | None = None,
) -> tuple[DataFrame, int]:
    """Number rows consecutively in ``order_by`` order, like an ``IDENTITY(seed, 1)``.

    Returns the numbered rows and the last id issued, which the next batch
    passes back as ``last_issued`` so ids are never reused.

    No single task sees all rows: a distributed sort range-partitions the data,
    each row gets its position inside its partition, and a table of partition
    sizes (one row per partition, hence bounded by the partition count) turns
    positions into global numbers. The sorted data is checkpointed so that
    counting and numbering see the same partitions even after executor loss.
    ``order_by`` must be a total order over the rows.
    """
    start = seed if last_issued is None else last_issued + 1
    spark = df.sparkSession
    sorted_rows = df.sort(*order_by).withColumn("_rid", F.monotonically_increasing_id())
    sorted_rows = sorted_rows.checkpoint(eager=True)
    part = F.shiftright(F.col("_rid"), 33)
    sizes = sorted_rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n")).collect()
    offsets, running = [], 0
    for r in sorted(sizes, key=lambda r: r["_part"]):
        offsets.append((r["_part"], running))
        running += r["_n"]
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_part long, _offset long")
    within = F.col("_rid").bitwiseAND(F.lit((1 << 33) - 1))
    numbered = (
        sorted_rows.join(F.broadcast(offset_df), part == F.col("_part"))
        .withColumn(column, F.lit(start) + F.col("_offset") + within)
        .drop("_rid", "_part", "_offset")
    )
    return numbered, start + running - 1
