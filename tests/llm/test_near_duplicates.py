from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rowsmith.llm import near_duplicates
from rowsmith.llm.components import components, links_by_key
from rowsmith.llm.near_duplicates import (
    SIMILAR, Rarity, document_classes, duplicate_classes, keep_first_of_class, rare_part, run_counts, sample_bands, similarity, word_runs,
)

FLAT = Rarity((np.zeros(0, np.uint64), np.zeros(0, np.int64)), 10, 1)


def plain_runs(text):
    words = text.split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def plain_similarity(a, b):
    a, b = plain_runs(a), plain_runs(b)
    return sum((a & b).values()) / sum((a | b).values())


def sentence(random, size):
    return [f"w{x}" for x in random.integers(0, 500, size)]


def test_similarity_and_samples():
    random = np.random.default_rng(2)
    left, right = [], []
    for _ in range(300):
        words = sentence(random, 200)
        left.append(" ".join(words))
        words[50:60] = sentence(random, 10)
        right.append(" ".join(words))
    left += ["a b", "a b", "x y z"]
    right += ["a b", "a c", "x y z x y"]
    exact = [plain_similarity(a, b) for a, b in zip(left, right, strict=True)]
    assert similarity(pa.array(left), pa.array(right), FLAT) == pytest.approx(exact)
    bands = [sample_bands(runs, FLAT.weights(runs))[1] for runs in (word_runs(pa.array(t[:300])) for t in (left, right))]
    # Three samples agree as often as the cube of the similarity says.
    assert np.mean(bands[0] == bands[1]) == pytest.approx(np.mean(np.array(exact[:300]) ** 3), abs=0.03)


def test_components(spark):
    random = np.random.default_rng(4)
    links = [(int(a), int(b)) for a, b in random.integers(0, 300, (170, 2))] + [(i, i + 1) for i in range(400, 450)]
    root = {x: x for link in links for x in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {x: r for x, r in root.items() if x != r}


def test_links_of_a_chain_under_one_key(spark):
    # Only neighbours are similar, and two chains do not meet.
    order = [int(x) for x in np.random.default_rng(8).permutation(60)]
    place = {doc: at + 10 * (at >= 40) for at, doc in enumerate(order)}
    keys = spark.createDataFrame([(0, 7, doc) for doc in order], "band int, key long, doc long")
    places = spark.createDataFrame(list(place.items()), "doc long, place long")

    def similar(pairs):
        both = pairs.join(places, "doc").join(places.withColumnsRenamed({"doc": "leader", "place": "other"}), "leader")
        return both.where("abs(place - other) <= 2").select("doc", "leader")

    links = links_by_key(keys, similar)
    root = {r.node: r.root for r in components(links.selectExpr("doc a", "leader b")).collect()}
    assert {doc: root.get(doc, doc) for doc in order} == {doc: min(part) for part in (order[:40], order[40:]) for doc in part}


def test_groups_of_copies_and_odd_rows(spark):
    random = np.random.default_rng(6)
    rows, group = [], {}
    for base in range(12):
        words = sentence(random, 300)
        for copy in range(1 if base % 3 == 0 else 15):
            edited = list(words)
            if copy:
                edited[20 * copy - 10] = "edited"
            group[len(rows)] = base
            rows.append((len(rows), " ".join(edited), "x"))
    first = {b: min(i for i, g in group.items() if g == b) for b in group.values()}
    rows += [(1000, None, "x"), (1001, "", "x"), (1002, " ", "x"), (1003, "one two", "x"), (1004, "one  two", "y"), (None, "alone here", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, first string").repartition(4)
    found = {r.doc.id: r["first"].id for r in duplicate_classes(docs).collect()}
    assert found == {i: first[g] for i, g in group.items()} | {1003: 1003, 1004: 1003, None: None}
    kept = keep_first_of_class(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {*first.values(), 1000, 1001, 1002, 1003, None}
    assert duplicate_classes(docs.limit(0)).count() == 0


def test_copies_in_a_third_of_the_rows_weigh_like_others(spark):
    random = np.random.default_rng(12)
    base = sentence(random, 300)
    texts = [base]
    for copy in range(19):
        edited = list(base)
        for k, at in enumerate(random.choice(np.arange(5, 290, 6), 6, replace=False)):
            edited[at] = f"edit{copy}.{k}"
        texts.append(edited)
    texts = [" ".join(words) for words in texts + [sentence(random, 300) for _ in range(40)]]
    assert all(0.8 < plain_similarity(texts[0], t) < 0.9 for t in texts[1:20])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc.id: r["first"].id for r in duplicate_classes(docs).collect()}
    assert found == {i: 0 if i < 20 else i for i in range(60)}


def test_a_passage_of_several_documents_weighs_less(spark):
    random = np.random.default_rng(14)
    passage = [f"p{k}" for k in range(60)]
    texts = [sentence(random, 400) + passage * (i < 15) for i in range(198)]
    texts += [passage + [f"own{i}.{k}" for k in range(6)] for i in range(2)]
    texts = [" ".join(words) for words in texts]
    assert plain_similarity(*texts[-2:]) > 0.8
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for parts in (1, 7):
        found = {r.doc.id: r["first"].id for r in duplicate_classes(docs.repartition(parts)).collect()}
        assert found == {i: i for i in range(200)}


def test_similar_texts_share_a_rare_run():
    random = np.random.default_rng(18)
    texts = []
    for _ in range(60):
        words = [f"w{min(int(x), 40)}" for x in random.zipf(1.5, 150)]
        for changes in (0, 1, 2, 4):
            edited = list(words)
            for at in random.integers(0, 150, changes):
                edited[at] = "edited"
            texts.append(" ".join(edited))
    runs = word_runs(pa.array(texts))
    hashes, counts = np.unique(runs.hashes, return_counts=True)
    frequent = hashes[counts > 1], counts[counts > 1]
    rarity = Rarity(frequent, len(texts), 1)
    rare = rare_part(runs, rarity, frequent)
    parts = [set(runs.hashes[rare[runs.owner[rare] == i]]) for i in range(len(texts))]
    a, b = np.triu_indices(len(texts), 1)
    close = similarity(pa.array(texts).take(pa.array(a)), pa.array(texts).take(pa.array(b)), rarity) >= SIMILAR
    assert close.sum() > 100
    assert all(parts[i] & parts[j] for i, j in zip(a[close], b[close], strict=True))
    assert len(rare) < len(runs.owner) / 2


def test_unlike_texts_with_a_very_frequent_word_pair_are_not_all_compared(spark, monkeypatch):
    # Made-up texts that repeat one word pair and have nothing else in common; each of the last ten is an edited copy.
    texts = [[f"own{i}.{k}" for k in range(60)] + ["again", "and"] * 100 for i in range(300)]
    texts += [["edited", *texts[i][1:]] for i in range(290, 300)]
    compared, verified = [], near_duplicates._verified
    monkeypatch.setattr(near_duplicates, "_verified", lambda pairs, *rest: compared.append(pairs.count()) or verified(pairs, *rest))
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    found = {r.doc.id: r["first"].id for r in duplicate_classes(docs.repartition(4)).collect()}
    assert found == {i: i if i < 300 else i - 10 for i in range(310)}
    assert sum(compared) < 12 * len(texts)


def test_pairs_reach_python_in_small_batches(spark, monkeypatch):
    large, text_slices = spark.sparkContext.accumulator(0), near_duplicates.text_slices

    def watched(batches, *columns, size):
        def seen():
            for batch in batches:
                large.add(int(batch.num_rows > 500))
                yield batch

        return text_slices(seen(), *columns, size=size)

    monkeypatch.setattr(near_duplicates, "text_slices", watched)
    texts = spark.createDataFrame([(i, 0, "one two three") for i in range(1200)], "id long, tag long, text string").coalesce(1)
    signed = texts.selectExpr("struct(id, tag) doc", "array(0L) runs", "array(2) having")
    pairs = texts.where("id > 0").selectExpr("struct(id, tag) doc", "struct(0L id, 0L tag) leader")
    rows = spark.conf.get(near_duplicates.BATCH_ROWS)
    assert near_duplicates._verified(pairs, texts, signed, 1200).count() == 1199
    assert large.value == 0
    assert spark.conf.get(near_duplicates.BATCH_ROWS) == rows


def test_run_counts_over_slices(spark):
    random = np.random.default_rng(16)
    texts = [" ".join(f"w{x}" for x in random.integers(0, 3, 40)) for _ in range(30)]
    rows = [(text, i % 5 == 0, i % 4) for i, text in enumerate(texts)]
    expected = Counter(run for i, text in enumerate(texts) if i % 5 for run in plain_runs(text))
    found = run_counts(spark.createDataFrame(rows, "text string, copy boolean, slice long"), 50_000_000).collect()
    for number in range(4):
        runs = {run for i, text in enumerate(texts) if i % 4 == number for run in plain_runs(text)}
        counts = [n for row in found if row.slice == number for n in row.having]
        assert sorted(counts) == sorted(expected[run] for run in runs if expected[run] > 1)


def test_one_of_repeated_rows_is_kept(spark):
    rows = [(1, "one two three", "a"), (1, "one two three", "b"), (2, "one two three", "c"), (3, "other words", "d"), (4, " ", "e"), (4, " ", "f"), (None, "no id", "g"), (None, "no id", "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = Counter((r.doc_id, r.text) for r in keep_first_of_class(spark, docs, "").collect())
    assert kept == {(1, "one two three"): 1, (3, "other words"): 1, (4, " "): 2, (None, "no id"): 1}


def test_documents(spark, sf_small):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    found = {r.doc_id: r.class_id for r in document_classes(spark, sf_small).collect()}
    assert found.keys() == texts.keys()
    runs = {i: plain_runs(t) for i, t in texts.items()}
    for a, b in combinations(texts, 2):
        alike = sum((runs[a] & runs[b]).values()) / sum((runs[a] | runs[b]).values()) if runs[a].keys() & runs[b].keys() else 0
        if alike > 0.9:
            assert found[a] == found[b]
        assert found[a] != found[b] or alike > 0.5
