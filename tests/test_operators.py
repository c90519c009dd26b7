"""Operators on small hand-built rows, including NULLs, ties and repeated keys."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rowsmith.functions.dates import parse_date, years_crossed
from rowsmith.functions.money import round_money
from rowsmith.functions.text import has_word, same_text, starts_with_ignore_case, words
from rowsmith.operators import constraints
from rowsmith.operators.changes import delete_all, delete_where, insert_rows, update_where
from rowsmith.operators.constraints import key_breaches, length_breaches, null_counts, orphan_counts
from rowsmith.operators.dedupe import conflicting_keys, rows_unique_by_key
from rowsmith.operators.relational import not_in, rows_at_max
from rowsmith.operators.schema_ops import (
    add_columns,
    apply_defaults,
    assign_identity,
    change_column_type,
    drop_column,
)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_rows_unique_by_key_keeps_copies_once_and_drops_conflicts(spark):
    df = spark.createDataFrame(
        [(1, None, "a"), (1, None, "a"), (2, 5, "b"), (2, 6, "b"), (3, 7, None)],
        "k long, x long, y string",
    )
    assert rows(rows_unique_by_key(df, "k"), "k", "x", "y") == [(1, None, "a"), (3, 7, None)]
    assert rows(conflicting_keys(df, "k"), "k") == [(2,)]


def test_not_in_follows_sql_null_rule(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k long")
    right = spark.createDataFrame([(2,)], "k long")
    with_null = spark.createDataFrame([(2,), (None,)], "k long")
    empty = spark.createDataFrame([], "k long")
    assert rows(not_in(left, "k", right, "k"), "k") == [(1,)]
    assert not_in(left, "k", with_null, "k").count() == 0
    assert not_in(left, "k", empty, "k").count() == 3


def test_rows_at_max_keeps_ties_and_ignores_nulls(spark):
    df = spark.createDataFrame([(1, 5), (2, 9), (3, 9), (4, None)], "id long, v int")
    assert rows(rows_at_max(df, "v"), "id") == [(2,), (3,)]
    nulls = spark.createDataFrame([(1, None)], "id long, v int")
    assert rows_at_max(nulls, "v").count() == 0


def test_update_reads_old_row_and_keeps_null_predicate_rows(spark):
    df = spark.createDataFrame([(1, 10, 20), (2, None, 1), (3, 30, 40)], "id long, a int, b int")
    change = update_where(df, F.col("a") > 5, {"a": F.col("b"), "b": F.col("a")})
    assert rows(change.table, "id", "a", "b") == sorted([(1, 20, 10), (2, None, 1), (3, 40, 30)], key=repr)
    # Law: old rows minus deleted plus inserted equal the new table.
    rebuilt = df.exceptAll(change.deleted).unionByName(change.inserted)
    assert rows(rebuilt, "id", "a", "b") == rows(change.table, "id", "a", "b")


def test_delete_keeps_unknown_rows_and_delete_all_keeps_schema(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (3, 1)], "id long, v int")
    change = delete_where(df, F.col("v") > 2)
    assert rows(change.table, "id") == [(2,), (3,)]
    assert rows(change.deleted, "id") == [(1,)]
    cleared = delete_all(df)
    assert cleared.table.count() == 0 and cleared.table.schema == df.schema
    assert cleared.deleted.count() == 3


def test_insert_fills_omitted_columns_with_null(spark):
    df = spark.createDataFrame([(1, "a", "x")], "id long, name string, email string")
    batch = spark.createDataFrame([(2, "b")], "id long, name string")
    assert rows(insert_rows(df, batch).table, "id", "email") == [(1, "x"), (2, None)]


def test_defaults_fill_only_omitted_columns(spark):
    schema = spark.createDataFrame([], "id long, salary decimal(10,2), bonus decimal(10,2)").schema
    omitted = spark.createDataFrame([(1,)], "id long")
    explicit = spark.createDataFrame([(2, None)], "id long, salary decimal(10,2)")
    defaults = {"salary": Decimal("50000.00")}
    assert rows(apply_defaults(omitted, schema, defaults), "salary", "bonus") == [(Decimal("50000.00"), None)]
    assert rows(apply_defaults(explicit, schema, defaults), "salary") == [(None,)]


def test_schema_changes(spark):
    df = spark.createDataFrame([(1, Decimal("12.99")), (2, Decimal("-12.99")), (3, None)], "id long, bal decimal(10,2)")
    assert rows(change_column_type(df, "bal", "int"), "id", "bal") == [(1, 12), (2, -12), (3, None)]
    with pytest.raises(ValueError):
        drop_column(df, "phone")
    added = add_columns(df, {"tier": "string", "points": "int"})
    assert added.columns == ["id", "bal", "tier", "points"]
    assert rows(added, "tier", "points") == [(None, None)] * 3


def test_identity_is_consecutive_across_partitions_and_continues(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("k")).repartition(7)
    numbered, last = assign_identity(df, ["k"], "n", seed=20251)
    got = rows(numbered, "k", "n")
    assert got == sorted([(k, 20251 + k) for k in range(1000)], key=repr)
    assert last == 21250
    more, last2 = assign_identity(spark.range(0, 3).toDF("k"), ["k"], "n", last_issued=last)
    assert rows(more, "n") == [(21251,), (21252,), (21253,)] and last2 == 21253


def test_constraint_checks(spark):
    df = spark.createDataFrame([(1, "ab"), (1, "abc"), (None, "x"), (2, None)], "k long, s string")
    assert rows(key_breaches(df, "k"), "key_value", "row_count") == sorted([(1, 2), (None, 1)], key=repr)
    assert rows(length_breaches(df, "k", {"s": 2}), "column_name", "row_key", "length") == [("s", 1, 3)]
    assert rows(null_counts(df, ["k", "s"]), "column_name", "null_rows") == [("k", 1), ("s", 1)]
    parent = spark.createDataFrame([(1,)], "k long")
    child = spark.createDataFrame([(1,), (5,), (5,), (None,)], "k long")
    assert rows(orphan_counts(child, "k", parent, "k"), "key_value", "row_count") == [(5, 2)]


def test_missing_parents_of_many_rows_are_counted_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(constraints, "ROWS_PER_TASK", 1_000)
    child = spark.range(20_000).select((F.col("id") % 15_000).alias("k"))
    found = orphan_counts(child, "k", spark.range(5_000).withColumnRenamed("id", "k"), "k")
    found = found.withColumn("task", F.spark_partition_id()).collect()
    assert {r.key_value: r.row_count for r in found} == {k: 1 for k in range(5_000, 15_000)}
    assert len({r.task for r in found}) > 20


@pytest.mark.parametrize(
    "text, word, expected",
    [
        ("Cash-on-arrival", "cash", True),
        ("Cashback Voucher", "cash", False),
        ("CASH ", "cash", True),
        ("Credit Card", "card", True),
        ("Card (contactless)", "CARD", True),
        ("Junior Suite", "suite", True),
        ("Suites", "suite", False),
        (None, "cash", None),
    ],
)
def test_whole_word_matching(spark, text, word, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(has_word("t", word)).first()[0] == expected


def test_words_split_on_punctuation_and_keep_non_ascii_letters(spark):
    df = spark.createDataFrame([("Øster-gård 42nd",)], "t string")
    assert df.select(words("t")).first()[0] == ["øster", "gård", "42nd"]


def test_text_equality_ignores_case_and_trailing_blanks_only(spark):
    df = spark.createDataFrame([("Occupied ",), ("OCCUPIED",), (" Occupied",), (None,)], "s string")
    assert [r[0] for r in df.select(same_text("s", "Occupied")).collect()] == [True, True, False, None]
    names = spark.createDataFrame([("john",), ("  Joran X",), (None,)], "n string")
    assert [r[0] for r in names.select(starts_with_ignore_case("n", "J")).collect()] == [True, False, None]


def test_dates_parse_both_forms_and_count_year_boundaries(spark):
    df = spark.createDataFrame([(" 2019-05-06 ",), ("10-22-2003",), ("31-31-2020",), ("n/a",), (None,)], "h string")
    assert [r[0] for r in df.select(parse_date("h")).collect()] == [
        dt.date(2019, 5, 6), dt.date(2003, 10, 22), None, None, None
    ]
    d = spark.createDataFrame([(dt.date(2024, 12, 31), dt.date(2025, 1, 1))], "a date, b date")
    assert d.select(years_crossed(F.col("a"), F.col("b"))).first()[0] == 1


def test_money_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("10.10"),), (Decimal("-10.10"),)], "b decimal(10,2)")
    got = [r[0] for r in df.select(round_money(F.col("b") * F.lit(Decimal("0.05")))).collect()]
    assert got == [Decimal("0.51"), Decimal("-0.51")]
