"""Physical layouts that let later reads skip data, standing in for indexes.

Parquet keeps min and max statistics per row group, and Spark pushes simple
comparisons into the reader, so data written in key order lets a range read
skip whole row groups. Partitioned folders let a read open only the matching
folders. These writers produce such layouts; the lookups read them back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.text import text_key, words


def sorted_by(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Range-partition and sort ``df`` on ``columns`` (a distributed sort).

    Each output file then covers a narrow key range, and each row group within
    it a narrower one.
    """
    return df.repartitionByRange(*columns).sortWithinPartitions(*columns)


# Rows per file of a sorted write. Each file then spans a narrow key range even
# when adaptive execution merges small range partitions.
ROWS_PER_FILE = 5_000_000


def write_sorted(df: DataFrame, path: str, columns: Sequence[str], rows_per_file: int = ROWS_PER_FILE) -> str:
    """Write ``df`` in ``columns`` order so range reads skip most files and row groups."""
    sorted_by(df, columns).write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file).parquet(path)
    return path


def partition_key(c: Column | str) -> Column:
    """Folder key of a text value: a digest of its comparison key, whatever its length."""
    return F.sha2(text_key(c).cast("binary"), 256)


def partition_key_of(value: str) -> str:
    """The folder key ``partition_key`` gives a Python string."""
    return hashlib.sha256(value.lower().rstrip(" ").encode()).hexdigest()


def write_partitioned_by_text(df: DataFrame, path: str, column: str, key_column: str) -> str:
    """Write ``df`` partitioned on the comparison key of a text column.

    Case and trailing-blank variants share one folder, so a lookup that
    ignores them opens one folder; the stored text stays in the data files. Small
    folders get one file; a folder with much data is written by several tasks.
    """
    keyed = df.withColumn(key_column, partition_key(column))
    keyed.hint("rebalance", key_column).write.mode("errorifexists").partitionBy(key_column).parquet(path)
    return path


def read_text_partition(spark: SparkSession, path: str, column: str, key_column: str, value: str) -> DataFrame:
    """Rows whose ``column`` equals ``value`` ignoring case and trailing blanks.

    The filter on the key column prunes folders before any file is opened.
    """
    rows = spark.read.parquet(path).where(F.col(key_column) == F.lit(partition_key_of(value)))
    return rows.where(text_key(column) == F.lit(value.lower().rstrip(" "))).drop(key_column)


def postings(df: DataFrame, table: str, key: str, columns: Sequence[str]) -> DataFrame:
    """Word postings of text columns: table_name, column_name, term, row_key.

    One row per distinct (column, word, key). Words are exploded per row, so
    the work grows with the text, never with pairs of rows.
    """
    parts = [
        df.select(
            F.lit(table).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.explode(F.array_distinct(words(c))).alias("term"),
            F.col(key).cast("bigint").alias("row_key"),
        )
        for c in columns
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def search_postings(index: DataFrame, table: str, column: str, word: str) -> DataFrame:
    """Row keys whose ``column`` holds ``word``, read from a postings table."""
    return index.where(
        (F.col("term") == F.lit(word.lower())) & (F.col("table_name") == table) & (F.col("column_name") == column)
    ).select("row_key")
