import hashlib
import re

from rowsmith.llm.contamination import benchmark_contamination, drop_contaminated, passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def search(text, items, size=10):
    """Words hit and items found, by trying every window at every place."""
    doc, hit, found = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        for i in range(max(1, len(item) - size + 1)) if item else ():
            window = item[i : i + size]
            for at in range(len(doc) - len(window) + 1):
                if doc[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(item_id)
    return len(hit), found


ITEMS = [
    (1, "One two three four five six seven eight nine ten eleven twelve"), (2, "short item"), (3, ""), (4, None), (5, "a a a a a a a a a a a"),
    (6, "one two three four five six seven eight nine ten"), (7, "É été"), (None, "no id here"),
]
TEXTS = [
    None, "", "...", "short", "short-ITEM", "x one two three four five six seven eight nine ten y", "a " * 12 + "b " + "a " * 9,
    "two three four five six seven eight nine ten eleven", "é été É été", "no id here", "a " * 3_000,
    "short item " * 3, "one two three four five six seven eight nine eleven ten",
]


def test_odd_rows_against_every_window(spark):
    rows = [(i % 9 or None, t, "x") for i, t in enumerate([*TEXTS, TEXTS[4]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, items string")
    items = spark.createDataFrame([(*i, "x") for i in ITEMS], "item_id long, text string, window string")
    found = {(r.doc_id, r.n_hit, frozenset(r["items"])) for r in passages(docs, items).collect()}
    expected = {(i, n, frozenset(s - {None})) for i, t, _ in rows for n, s in [search(t, ITEMS)] if n}
    assert found == expected
    assert passages(docs.limit(0), items).count() == 0 == passages(docs, items.limit(0)).count()


def test_documents(spark, sf_small):
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{sf_small}/benchmark.parquet").collect()]
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = benchmark_contamination(spark, sf_small).collect()
    assert len(rows) == len(texts) and any(r.contaminated for r in rows)
    for row in rows:
        n_hit, found = search(texts[row.doc_id], items)
        assert (row.n_words, row.n_hit, row.n_items) == (len(words(texts[row.doc_id])), n_hit, len(found))
        assert row.items_sha256 == hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
    kept = drop_contaminated(spark, docs, sf_small)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in rows if not r.contaminated}
