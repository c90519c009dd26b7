from itertools import product

import numpy as np
import pytest

from rowsmith.llm.quality import LineField, Lines, document_quality, even_share, good_chance, score_quality, train_quality


def test_chances_equal_sums_over_all_labellings():
    random = np.random.default_rng(5)
    counts = np.array([3, 0, 5, 1])
    lines = Lines(counts, np.ones(9), random.normal(size=(9, 4)))
    field = LineField(random.normal(size=4), random.normal(size=(2, 2)), random.normal(size=2))
    found = good_chance(field, lines)
    for start, count in zip(lines.starts, counts, strict=True):
        score = lines.features[start : start + count] @ field.emit
        good, total = np.zeros(count), 0.0
        for labels in product([0, 1], repeat=int(count)):
            if labels:
                pairs = sum(field.pairs[a, b] for a, b in zip(labels, labels[1:], strict=False))
                weight = np.exp(field.first[labels[0]] + pairs + np.dot(score, labels))
                good, total = good + weight * np.array(labels), total + weight
        if count:
            assert found[start : start + count] == pytest.approx(good / total)


def test_held_out_documents_are_told_apart(spark, sf_mid):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf_mid}/labels.parquet").collect()}
    rows = document_quality(spark, sf_mid).collect()
    held = [(r.score, r.predicted, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id in labels]
    assert len(held) > 50
    good, bad = [s for s, _, y in held if y == 1], [s for s, _, y in held if y == 0]
    ranked = np.mean([(g > b) + 0.5 * (g == b) for g in good for b in bad])
    assert ranked > 0.97
    assert np.mean([p == y for _, p, y in held]) > 0.95


def test_long_documents_shape_the_field(spark):
    rows = [(i, "\n".join(["plain words in a line", "#### $$$$ ####"][i % 2] for _ in range(100 + i))) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(20)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in score_quality(docs, train_quality(docs, labels)).collect()}
    assert all((score > 0.9) if i % 2 == 0 else (score < 0.1) for i, score in scores.items())
    assert [even_share(sizes, 10) for sizes in ([], [2, 3], [1, 20, 30], [50])] == [0, 3, 4, 10]


def test_odd_rows(spark):
    field = LineField(np.full(19, 0.1), np.zeros((2, 2)), np.zeros(2))
    rows = [(None, None, 1), (1, "", 2), (2, "\n \n", 3), (3, "A b\n\nc", 4), (3, "A b\n\nc", 4), (4, "x " * 50_000, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score long")
    scores = [r.score for r in score_quality(docs, field).orderBy("doc_id").collect()]
    assert scores[:3] == [0, 0, 0] and scores[3] == scores[4] and all(0 < s < 1 for s in scores[3:])
    assert score_quality(docs.limit(0), field).count() == 0
