import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from rowsmith.llm.passages import _ranges, cut_repeated_passages, documents_without_repeated_passages


def cut(rows, window):
    """Every window against all that started before it."""
    seen, out = set(), []
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            run = tuple(words[i : i + window])
            if run in seen:
                gone.update(range(i, i + window))
            seen.add(run)
        out.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def test_random_texts_against_all_windows(spark):
    random = np.random.default_rng(8)
    rows = []
    for i in range(150):
        words = [f"w{x}" for x in random.integers(0, 3, random.integers(0, 40))]
        if i % 3 == 0 and rows:
            words += (rows[random.integers(len(rows))][1] or "").split()[3:]
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    for window in (2, 5, 8):
        assert sorted(map(tuple, cut_repeated_passages(docs, window).collect())) == cut(rows, window)


def test_odd_rows(spark):
    rows = [(None, "a b c d", 1), (1, None, 1), (2, "", 1), (3, "\n x a b c  d\ty\x1cz é", 1), (4, "a b", 1), (5, "p q r s", 1), (5, "p q r s", 2),
            (6, "z " * 30_000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, starts int")
    found = sorted(map(tuple, cut_repeated_passages(docs, 4).collect()), key=str)
    assert found == sorted([*cut([r[:2] for r in rows[:6]], 4), (5, 4, 0, "p q r s"), (6, 30_000, 29_999, "z")], key=str)
    assert cut_repeated_passages(docs.limit(0)).count() == 0


def test_documents(spark, sf_mid):
    texts = sorted((r.doc_id, r.text) for r in spark.read.parquet(f"{sf_mid}/documents.parquet").collect())
    found = sorted(map(tuple, documents_without_repeated_passages(spark, sf_mid).collect()))
    assert found == [(i, n, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, n, gone, kept in cut(texts, 20)]


def test_a_repeated_passage_is_marked_by_its_ends(spark):
    rows = spark.createDataFrame([(list(range(10_000)),), ([0, 5, 11, 12, 17, 30],), ([7],), ([],)], "at array<long>")
    starts, ends = _ranges(F.col("at"), 5)
    found = [tuple(r) for r in rows.select(starts, ends).collect()]
    assert found == [([0], [10_004]), ([0, 11, 30], [10, 22, 35]), ([7], [12]), ([], [])]
