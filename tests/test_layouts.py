"""Layouts must give the same rows as a scan and let the reader skip data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rowsmith.plans import hotel_reports, layouts
from rowsmith.sources.layout import read_text_partition, search_postings, write_partitioned_by_text, write_sorted
from rowsmith.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sorted_ledger_pushes_the_date_range_into_the_scan(spark, sf_mid, scratch):
    ledger = read_table(spark, sf_mid, "ledger_entries")
    path = write_sorted(ledger, scratch + "/ledger", ["transaction_date", "amount"], rows_per_file=2000)
    week = spark.read.parquet(path).where(
        F.col("transaction_date").between(F.lit(dt.date(2025, 3, 1)), F.lit(dt.date(2025, 3, 7)))
    )
    plan = plan_of(week)
    assert "PushedFilters" in plan and "transaction_date" in plan.split("PushedFilters")[1]
    # Row groups are written in date order, so few files hold the week.
    files = spark.read.parquet(path).where(
        F.col("transaction_date").between(F.lit(dt.date(2025, 3, 1)), F.lit(dt.date(2025, 3, 7)))
    ).select(F.input_file_name()).distinct().count()
    total = spark.read.parquet(path).select(F.input_file_name()).distinct().count()
    assert files <= 2 < total


def test_rooms_by_type_prune_to_one_folder(spark, sf_mid, scratch):
    rooms = read_table(spark, sf_mid, "rooms")
    path = write_partitioned_by_text(rooms, scratch + "/rooms", "room_type", "k")
    suites = read_text_partition(spark, path, "room_type", "k", "Suite")
    assert "PartitionFilters: [isnotnull(k" in plan_of(suites)
    expected = rooms.where(F.rtrim(F.lower("room_type")) == "suite")
    assert sorted(suites.collect()) == sorted(expected.collect())


def test_postings_answer_word_searches(spark, sf_mid):
    index = layouts.build_text_postings(spark, sf_mid)
    from_index = {r.row_key for r in search_postings(index, "payments", "payment_method", "CASH").collect()}
    scanned = {r.payment_id for r in hotel_reports.payment_method_search(spark, sf_mid).collect()}
    assert from_index == scanned
    suites = {r.row_key for r in search_postings(index, "rooms", "room_type", "suite").collect()}
    available = {r.row_key for r in search_postings(index, "rooms", "room_status", "available").collect()}
    assert suites & available == {r.room_id for r in hotel_reports.room_text_search(spark, sf_mid).collect()}


def test_name_lookup_equals_filter(spark, sf_mid):
    lookup = layouts.build_guest_name_lookup(spark, sf_mid)
    name = lookup.orderBy("customer_id").first().customer_name
    via_lookup = {r.customer_id for r in lookup.where(F.col("customer_name") == name).collect()}
    guests = read_table(spark, sf_mid, "guests")
    assert via_lookup == {r.customer_id for r in guests.where(F.col("customer_name") == name).collect()}


def rows_scanned(df) -> int:
    """Rows that the file reader of a collected ``df`` handed on, after skipping row groups."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().get("numOutputRows").get().value()


def test_name_lookup_reads_few_of_the_names(spark, sf_mid, scratch):
    guests = read_table(spark, sf_mid, "guests").where("customer_name IS NOT NULL").select("customer_name", "customer_id")
    path = write_sorted(guests, scratch + "/names", ["customer_name"], rows_per_file=50)
    total, name = guests.count(), guests.orderBy("customer_id").first().customer_name
    found = layouts.lookup_guest_ids(spark, path, name)
    assert 0 < found.count() <= rows_scanned(found) <= total / 4


def test_common_values_fill_several_files(spark, scratch):
    rows = spark.range(200_000).select("id", F.lit("cash").alias("term"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "200k")
    try:
        folder = write_partitioned_by_text(rows, scratch + "/by_text", "term", "k")
        word = write_sorted(rows, scratch + "/by_word", ["term", "id"], rows_per_file=50_000)
    finally:
        spark.conf.set(size, before)
    for path in (folder, word):
        assert spark.read.parquet(path).select(F.input_file_name()).distinct().count() > 1
