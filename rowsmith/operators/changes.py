"""Table changes: UPDATE, DELETE, INSERT and TRUNCATE on immutable DataFrames.

Each change returns a ``Change`` holding the new table and the rows it removed
(``deleted``, the before images) and added (``inserted``, the after images),
the two sets a database hands to its triggers. The law every change keeps:
old rows minus ``deleted`` plus ``inserted`` equal the new table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowsmith.operators.relational import when_true


@dataclass(frozen=True)
class Change:
    """The table after a statement and the rows the statement took out and put in."""

    table: DataFrame
    inserted: DataFrame
    deleted: DataFrame


def update_where(df: DataFrame, predicate: Column, assignments: dict[str, Column]) -> Change:
    """``UPDATE t SET c = expr, .. WHERE predicate``.

    Every assignment and the predicate read the old row, in one projection, so
    ``SET a = b, b = a`` swaps. Rows where the predicate is NULL are unchanged.
    Each new value is cast back to its column's type, as a table would store it.
    """
    hit = "_rowsmith_hit"
    marked = df.withColumn(hit, when_true(predicate))
    types = {f.name: f.dataType for f in df.schema.fields}
    new_cols = [
        (F.when(F.col(hit), assignments[c].cast(types[c])).otherwise(F.col(c)) if c in assignments else F.col(c)).alias(c)
        for c in df.columns
    ]
    table = marked.select(*new_cols)
    inserted = marked.where(F.col(hit)).select(*new_cols)
    deleted = marked.where(F.col(hit)).select(*df.columns)
    return Change(table, inserted, deleted)


def delete_where(df: DataFrame, predicate: Column) -> Change:
    """``DELETE FROM t WHERE predicate``; rows where it is NULL stay."""
    gone = when_true(predicate)
    return Change(df.where(~gone), df.where(F.lit(False)), df.where(gone))


def delete_all(df: DataFrame) -> Change:
    """``DELETE t``: no rows left, same schema; every row is reported deleted."""
    return Change(df.where(F.lit(False)), df.where(F.lit(False)), df)


def conform(batch: DataFrame, schema: StructType) -> DataFrame:
    """Columns of ``batch`` matched to ``schema`` by name and cast to its types.

    Columns the batch omits become NULL; use ``schema_ops.apply_defaults`` first
    where the table declares defaults.
    """
    present = {c.lower(): c for c in batch.columns}
    cols = []
    for f in schema.fields:
        source = present.get(f.name.lower())
        value = F.col(source) if source is not None else F.lit(None)
        cols.append(value.cast(f.dataType).alias(f.name))
    return batch.select(*cols)


def insert_rows(df: DataFrame, batch: DataFrame) -> Change:
    """``INSERT INTO t(cols) ..``: append ``batch`` after fitting it to ``df``'s schema."""
    new_rows = conform(batch, df.schema)
    return Change(df.unionByName(new_rows), new_rows, df.where(F.lit(False)))


def insert_select(df: DataFrame, query: DataFrame, columns: list[str]) -> Change:
    """``INSERT INTO t(columns) SELECT ..``: query columns matched by position."""
    if len(columns) != len(query.columns):
        raise ValueError(f"{len(columns)} target columns for {len(query.columns)} values")
    return insert_rows(df, query.toDF(*columns))
