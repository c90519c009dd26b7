"""The filter audit equals running the filters one after the other, in every order."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from rowsmith.llm.filter_audit import audit_document_filters

DOCS = "doc_id long, text string, source string, part string, failed int"
LABELS = "doc_id long, quality int, toxic int"
WORDS = " ".join(f"word{i}" for i in range(60))


def run_filters(docs, labels):
    """Every order of the filters on every part, one document at a time."""
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, t in labels if t == 1}
    fails = []
    for doc_id, text, source, *_ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails.append((
            source or "", doc_id,
            {
                "A": len(words) < 50,
                "B": 100 * len(set(words)) < 65 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                "D": re.search(r"[#$%&*|]", text) is not None,
                "E": any(o is not None and doc_id is not None and o < doc_id and (t or "") == text for o, t, *_ in docs),
            },
        ))
    rows, shares = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for part in {f[0] for f in fails}:
            left = [f for f in fails if f[0] == part]
            gone = []
            for step, name in enumerate(order, 1):
                out = [f for f in left if f[2][name]]
                redundant = sum(f[2][name] for f in gone)
                left, gone = [f for f in left if not f[2][name]], gone + out
                unique = sum(f[0] == part and f[2][name] and sum(f[2].values()) == 1 for f in fails)
                shares[part, name] += len(out)
                rows[part, order, step] = [
                    len(left), len(out), redundant, unique, sum(f[1] in good for f in out), sum(f[1] in toxic for f in out)
                ]
    return {key: (*counts, shares[key[0], key[1][key[2] - 1]]) for key, counts in rows.items()}


def audited(spark, folder, docs, labels):
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")
    rows = audit_document_filters(spark, folder).collect()
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in rows}
    assert len(got) == len(rows)
    return got


def test_equals_filters_run_in_every_order(spark, scratch):
    texts = [
        WORDS, WORDS, WORDS + " #", "short", "short", "SHORT *", None, "", " \t\n", "same " * 70, WORDS.upper(), WORDS.upper() + "|",
        "one\x0btwo three", "ÄÖÜ " * 60, WORDS * 300,
    ]
    docs = [(i * 3 % 31, t, ("web", "books", None)[i % 3], "clash", 7) for i, t in enumerate(texts)]
    docs += [docs[0], (None, "short", "web", "clash", 7), (40, WORDS, "web", "clash", 7)]
    labels = [(i, i % 2, i % 5 == 0) for i in range(0, 31, 3)] + [(1, None, None), (40, 1, 1), (99, 1, 1)]
    labels = [(i, q, None if t is None else int(t)) for i, q, t in labels]
    assert audited(spark, scratch, docs, labels) == run_filters(docs, labels)


def test_no_documents_give_no_rows(spark, scratch):
    assert audited(spark, scratch, [], []) == {}
