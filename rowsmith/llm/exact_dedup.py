"""Exact deduplication of documents that keep arriving.

A stream keeps one small entry for every text it has ever seen: the text's digest,
how many documents have it, and the id and place of the one that stays. Entries
never expire and live on the executors' disks, not in memory. Digests alone do not
decide: where one was met before, the texts behind it are compared in full, and
texts that only share a digest are told apart.

Everything is built from Spark SQL functions.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.key_groups import with_groups
from rowsmith.llm.stored import BROADCAST_BYTES, stored
from rowsmith.session import checkpoint_root

# State in RocksDB files. Each partition has a store of its own, so none reserves
# disk space ahead of need, and a batch saves its changes instead of whole stores.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
BREAKS = " \t\n\x0b\x0c\r"


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def located_texts(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Each document's id, text without white space, that text's digest, and where its row is stored.

    ``docs`` has ``doc_id`` and ``text`` and comes straight from a Parquet reader
    or stream, which knows the file and position of every row.
    """
    text = F.coalesce("text", F.lit(""))
    bare = text
    for character in BREAKS:
        bare = F.replace(bare, F.lit(character))
    return docs.select(
        F.col("doc_id").alias("id"), F.length(text).alias("n_chars"), bare.alias("bare"), digest(bare).alias("digest"),
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("position"),
    )


def _group() -> list[Column]:
    """Members of a group, and the one that stays: the longest original, then the smallest id, then any one place."""
    order = F.struct("n_chars", (-F.col("id")).alias("by_id"), "file", "position", "id")
    return [F.count("*").alias("members"), F.max(order).alias("first")]


def follow_texts(docs: DataFrame, folder: str, digest: Callable[[Column], Column] = sha256) -> None:
    """Take in the documents of a stream that ``folder`` has not seen yet.

    ``folder`` keeps the stream's progress and state and, batch by batch, the
    entries that changed. A batch repeated after a stop writes the same entries.
    """
    entries = located_texts(docs, digest).groupBy("digest").agg(*_group())
    spark = docs.sparkSession
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        query = (
            entries.writeStream.outputMode("update")
            .foreachBatch(lambda changed, _: changed.write.mode("append").parquet(f"{folder}/entries"))
            .option("checkpointLocation", f"{folder}/progress")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def repeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The latest entry of every digest that several documents have. Members only grow, so the largest count is the latest."""
    schema = "digest string, members long, first struct<n_chars: int, by_id: long, file: string, position: long, id: long>"
    entries = spark.read.schema(schema).parquet(f"{folder}/entries").where("members > 1")
    return entries.groupBy("digest").agg(F.max(F.struct("members", "first")).alias("last")).select("digest", "last.*")


def _shared_by_different_texts(texts: DataFrame, repeated: DataFrame) -> DataFrame:
    """Digests behind which not all texts are the same, compared byte by byte.

    Copies meet in the task that reads them, so one text travels once a task,
    however many documents have it. Texts met once are left out beforehand if the
    hashes of the repeated ones can be broadcast.
    """
    hits = repeated.select(F.xxhash64("digest").alias("hit"))
    if repeated.count() * 16 <= BROADCAST_BYTES:
        texts = texts.join(F.broadcast(hits), F.xxhash64("digest") == F.col("hit"), "left_semi")
    return texts.groupBy("digest", "bare").count().groupBy("digest").agg(F.count("*").alias("texts")).where("texts > 1").select("digest")


def group_copies(docs: DataFrame, repeated: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Which group of equal texts each document is in, and whether it stays.

    Texts are equal if they are the same without white space; a null text is an
    empty one. Of a group one row stays: the one with the longest original text,
    then the smallest id (null last). Rows that repeat an id count as rows of their
    own, and still only one stays. Returns ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and ``digest`` for every row of ``docs``; other columns are not read.
    """
    texts = located_texts(docs, digest)
    repeated = stored(repeated)
    clashing = stored(_shared_by_different_texts(texts.select("digest", "bare"), repeated))
    rows = texts.drop("bare", "n_chars")
    none_clash = clashing.isEmpty()
    if not none_clash:
        rows = rows.join(clashing, "digest", "left_anti")
    grouped = with_groups(rows, repeated, "digest", "members", F.xxhash64("file", "position").cast("string"))
    if not none_clash:
        apart = texts.join(clashing, "digest", "left_semi")
        groups = apart.groupBy("bare").agg(*_group())
        grouped = grouped.unionByName(apart.join(groups, "bare").select(grouped.columns))
    first, alone = F.col("first"), F.col("first").isNull()
    stays = (first["file"] == F.col("file")) & (first["position"] == F.col("position"))
    return grouped.select(
        F.col("id").alias("doc_id"), F.when(alone, F.col("id")).otherwise(first["id"]).alias("keep_id"),
        F.coalesce("members", F.lit(1).cast("long")).alias("group_size"), (alone | stays).alias("kept"), "digest",
    )


def document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents with the same text, white space aside, and the one of each that stays."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    folder = f"{checkpoint_root(spark)}/seen-texts/{uuid.uuid4().hex}"
    # A pattern, because a stream takes no path of a single file.
    follow_texts(spark.readStream.schema(docs.schema).parquet(f"{source_dir}/documents.parque[t]"), folder)
    return group_copies(docs, repeated_texts(spark, folder)).withColumnRenamed("digest", "text_sha256")
