import hashlib

import numpy as np

from rowsmith.llm.fingerprints import document_fingerprints, fingerprints, likeness, similar_texts


def test_likeness_follows_edits():
    random = np.random.default_rng(1)
    draw = lambda n: "".join(random.choice(list("etaoin shrdlu"), n))
    for size in (300, 5_000, 40_000):
        text = draw(size)
        edits = [text, text[: size // 2] + "#" + text[size // 2 + 1 :], text[: size * 9 // 10] + draw(size // 10), text[: size // 2] + draw(size // 2), draw(size)]
        own = fingerprints([text])[0]
        alike = [likeness(own, p) for p in fingerprints(edits)]
        assert alike[0] == 1 and alike == sorted(alike, reverse=True)
        assert alike[1] > 0.9 and alike[2] > 0.8 and 0.4 < alike[3] < 0.65 and alike[4] < 0.15


def test_odd_texts_do_not_depend_on_their_neighbours():
    texts = ["", "a", "abc", "é漢😀", "a" * 5000, "\0", "x" * 127, "x" * 129, "ab" * 30_000]
    assert fingerprints(texts) == [fingerprints([t])[0] for t in texts] == fingerprints(texts[::-1])[::-1]
    assert fingerprints([]) == []
    assert likeness(*fingerprints(["", ""])) == 1 and likeness(*fingerprints(["", "a"])) == 0


def test_edited_copies_meet(spark):
    random = np.random.default_rng(2)
    draw = lambda n: "".join(random.choice(list("etaoin shrdlu"), n))
    texts = [draw(int(n)) for n in random.integers(400, 3_000, 40)]
    copies = [t[: len(t) * 7 // 8] + "inserted" + t[len(t) * 7 // 8 :] for t in texts]
    rows = list(enumerate(fingerprints(texts + copies + texts)))
    found = {(r.leader, r.doc) for r in similar_texts(spark.createDataFrame(rows, "doc long, fingerprint string")).collect()}
    assert found <= {(i, i + 40) for i in range(40)} and len(found) >= 36


def test_documents_and_odd_rows(spark, sf_small, scratch):
    odd = [(3, "three"), (None, "first"), (1, None), (2, ""), (3, "and"), (9, "é" * 7)]
    spark.createDataFrame(odd, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    for folder in (scratch, sf_small):
        rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
        rows = sorted(((r.doc_id, r.text or "") for r in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        expected = []
        for (doc_id, text), (_, after) in zip(rows, rows[1:] + rows[:1], strict=True):
            edited = text[: len(text) - len(text) // 2] + after[: len(text) // 2]
            own, changed, following = fingerprints([text, edited, after])
            digest = hashlib.sha256(edited.encode()).hexdigest()
            expected.append((doc_id, len(text), digest, own, changed, likeness(own, changed), likeness(own, following)))
        assert sorted(map(tuple, document_fingerprints(spark, folder).collect()), key=str) == sorted(expected, key=str)
