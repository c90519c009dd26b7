"""Exact deduplication equals grouping by text in memory."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from rowsmith.llm.exact_dedup import document_copies, follow_texts, group_copies, repeated_texts

DOCS = "doc_id long, text string, digest string, members long"


def bare(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def expected(docs):
    groups = {}
    for doc_id, text, *_ in docs:
        groups.setdefault(bare(text), []).append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    out = []
    for text, members in groups.items():
        members.sort(key=lambda m: m[:3])
        out += [
            (m[3], members[0][3], len(members), place == 0, hashlib.sha256(text.encode()).hexdigest())
            for place, m in enumerate(members)
        ]
    return sorted(out, key=repr)


def write(spark, folder, docs, name="documents", parts=3):
    spark.createDataFrame(docs, DOCS).repartition(parts).write.parquet(f"{folder}/{name}.parquet")


TEXTS = [
    "one two", "one  two", "onetwo", "one two\n", "One two", None, "", " \t\x0b\x0c\r\n", "ü ü", "üü", "a b", "ab", "solo", "long " * 40_000,
    "long" * 40_000, "one two",
]


def test_equals_grouping_in_memory(spark, scratch):
    docs = [(100 - i, text, "clash", 1) for i, text in enumerate(TEXTS)]
    docs += [docs[0], docs[0], (None, "solo", "clash", 1), (None, "odd", None, None)]
    write(spark, scratch, docs)
    got = document_copies(spark, scratch)
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, got.collect()), key=repr) == expected(docs)


def test_empty_table(spark, scratch):
    write(spark, scratch, [], parts=1)
    assert document_copies(spark, scratch).collect() == []


def test_texts_that_share_a_digest_are_told_apart(spark, scratch):
    docs = [(i, text, None, None) for i, text in enumerate(TEXTS)]
    write(spark, scratch, docs)

    def by_length(text):
        return F.length(text).cast("string")

    folder = f"{scratch}/state"
    stream = spark.readStream.schema(DOCS).parquet(f"{scratch}/documents.parque[t]")
    follow_texts(stream, folder, by_length)
    got = group_copies(spark.read.parquet(f"{scratch}/documents.parquet"), repeated_texts(spark, folder), by_length)
    assert sorted((tuple(r)[:4] for r in got.collect()), key=repr) == [e[:4] for e in expected(docs)]


def test_later_deliveries_meet_the_texts_of_earlier_ones(spark, scratch):
    docs = [(i, text, None, None) for i, text in enumerate(TEXTS)]
    folder, landing = f"{scratch}/state", f"{scratch}/landing"
    for start in range(0, len(docs), 6):
        spark.createDataFrame(docs[start : start + 6], DOCS).write.mode("append").parquet(landing)
        follow_texts(spark.readStream.schema(DOCS).parquet(landing), folder)
    got = group_copies(spark.read.parquet(landing), repeated_texts(spark, folder))
    assert sorted(map(tuple, got.collect()), key=repr) == expected(docs)
