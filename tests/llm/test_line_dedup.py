import numpy as np

from rowsmith.llm import line_dedup
from rowsmith.llm.line_dedup import drop_repeated_lines, keep_new_lines


def without_repeats(rows):
    """Each line against every earlier one."""
    seen, out = [], []
    for doc_id, text in rows:
        kept = []
        for line in text.split("\n"):
            words = set(line.split())
            if not any(len(words & s) * 5 >= len(words | s) * 4 for s in seen if words):
                kept.append(line)
            if words:
                seen.append(words)
        out.append((doc_id, "\n".join(kept)))
    return out


def test_random_lines_against_every_earlier_line(spark):
    random = np.random.default_rng(3)
    stock = [[f"w{min(int(x), 60)}" for x in random.zipf(1.3, random.integers(1, 25))] for _ in range(40)]
    rows = []
    for i in range(120):
        lines = []
        for _ in range(random.integers(0, 5)):
            words = list(stock[random.integers(len(stock))])
            for _ in range(random.integers(0, 4)):
                words[random.integers(len(words))] = f"w{random.integers(80)}"
            lines.append(" ".join(words))
        rows.append((i, "\n".join([*lines, ""])))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = sorted((r.doc_id, r.text) for r in drop_repeated_lines(docs).collect())
    assert found == without_repeats(rows)


def test_odd_rows(spark):
    long = "\n".join(f"line number {i} of many" for i in range(3_000))
    rows = [(2, "one two\nthree", "a", 1), (1, "one two", "b", 1), (None, None, "c", 1), (3, "", "d", 1), (4, "two one\n\n", "e", 1),
            (5, "x y z", "f", 1), (5, "x y z", "g", 1), (5, "x y", "h", 1), (6, long, "i", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, gone string, id int")
    found = {r.gone: r for r in drop_repeated_lines(docs).collect()}
    assert {k: r.text for k, r in found.items() if k != "i"} == {
        "a": "three", "b": "one two", "c": None, "d": "", "e": "\n", "f": "x y z", "g": "x y z", "h": "x y"
    }
    assert drop_repeated_lines(docs.limit(0)).count() == 0
    kept = keep_new_lines(spark, docs, "")
    assert kept.columns == docs.columns and {r.gone for r in kept.collect()} == set("abcdfghi")


def test_a_column_named_like_the_count_stays(spark):
    docs = spark.createDataFrame([(1, "one two", 77), (2, "one two\nthree", 88)], "doc_id long, text string, lines_removed long")
    assert sorted(tuple(r) for r in keep_new_lines(spark, docs, "").collect()) == [(1, "one two", 77), (2, "three", 88)]


def test_unlike_long_lines_are_not_compared(spark, monkeypatch):
    random = np.random.default_rng(5)
    # Made-up lines of some 150 words each from a stock of 2,000: they share many words, and none is similar to another.
    rows = [(i, " ".join(f"w{w}" for w in random.choice(2_000, 150, replace=False))) for i in range(400)]
    compared, similar = [], line_dedup._similar
    monkeypatch.setattr(line_dedup, "_similar", lambda pairs, *rest: compared.append(pairs.distinct().count()) or similar(pairs, *rest))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(tuple(r)[:2] for r in drop_repeated_lines(docs).collect()) == rows
    assert sum(compared) < 10


def test_lines_are_split_once(spark, monkeypatch):
    texts, word_sets = spark.sparkContext.accumulator(0), line_dedup._word_sets

    def counted(batches, frequent):
        def count():
            for batch in batches:
                texts.add(batch.num_rows)
                yield batch

        return word_sets(count(), frequent)

    monkeypatch.setattr(line_dedup, "_word_sets", counted)
    docs = spark.createDataFrame([(i, f"line {i} of some\nand the same one") for i in range(50)], "doc_id long, text string")
    assert drop_repeated_lines(docs).where("lines_removed > 0").count() == 49
    assert texts.value == 50


def test_texts_are_not_shuffled_to_cut_their_lines(spark):
    docs = spark.createDataFrame([(i, f"line {i} of some\nand the same one") for i in range(50)], "doc_id long, text string")
    plan = drop_repeated_lines(docs)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
