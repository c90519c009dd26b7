"""Publishing the result of a table change to a job's store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.operators.changes import Change
from rowsmith.session import job_root
from rowsmith.sources.store import TableStore


def job_store(spark: SparkSession, job: str, source_dir: str) -> TableStore:
    """The store a job publishes to, over the raw tables of ``source_dir``."""
    return TableStore(spark, job_root(spark, job, source_dir), source_dir)


def change_images(change: Change) -> DataFrame:
    """Before and after images of the changed rows, labelled in column ``image``."""
    before = change.deleted.withColumn("image", F.lit("before"))
    after = change.inserted.withColumn("image", F.lit("after"))
    return before.unionByName(after)


def publish_change(
    store: TableStore,
    table: str,
    change: Change,
    report_images: bool = False,
    extra: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Write the changed table (and optionally its images) as one commit.

    Returns the new table read back from storage, so callers continue from the
    written data rather than from the lineage that produced it.
    """
    commit = store.begin()
    path = commit.write(table, change.table)
    if report_images:
        commit.write(f"{table}_changes", change_images(change))
    for name, df in (extra or {}).items():
        commit.write(name, df)
    commit.publish()
    return store.spark.read.parquet(path)


def append_rows(store: TableStore, table: str, rows: DataFrame) -> DataFrame:
    """Publish ``rows`` beside the raw rows of ``table``, writing nothing else; return them read back."""
    commit = store.begin()
    path = commit.append(table, rows, onto_source=True)
    commit.publish()
    return store.spark.read.parquet(path)
