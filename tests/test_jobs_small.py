"""Job paths the shipped tables rarely reach, on small hand-built tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from rowsmith.plans import hotel_reports, integrity, maintenance
from rowsmith.sources.store import TableStore
from rowsmith.sources.tables import read_table

BOOKINGS = (
    "booking_id bigint, customer_id bigint, room_id bigint, check_in_date date, check_out_date date, "
    "total_amount decimal(10,2)"
)


def d(day: int) -> dt.date:
    return dt.date(2025, 3, day)


def test_booking_batch_rules(spark):
    bookings = spark.createDataFrame([(1, 10, 100, d(1), d(2), Decimal("5.00"))], BOOKINGS)
    guests = spark.createDataFrame([(10,), (11,)], "customer_id bigint")
    rooms = spark.createDataFrame([(100,), (101,)], "room_id bigint")
    batch = spark.createDataFrame(
        [
            (1, 2, 11, 101, d(1), d(3), None),      # clean
            (2, 1, 10, 100, d(1), d(3), None),      # id already stored
            (3, 3, 99, 101, d(4), d(4), None),      # unknown guest, dates not ordered
            (4, 4, None, 555, None, d(4), None),    # unknown room; NULL guest passes
            (5, 5, 11, 101, d(1), d(2), None),      # id twice in the batch
            (6, 5, 11, 101, d(1), d(2), None),
        ],
        "change_seq bigint, " + BOOKINGS,
    )
    got = sorted((r.change_seq, r.rule) for r in
                 integrity.booking_batch_violations(batch, bookings, guests, rooms, "change_seq").collect())
    assert got == [(2, "primary_key"), (3, "dates"), (3, "guest_reference"), (4, "room_reference"),
                   (5, "primary_key"), (6, "primary_key")]
    clean = batch.where("change_seq = 1")
    assert integrity.booking_batch_violations(clean, bookings, guests, rooms, "change_seq").count() == 0


def test_delete_goes_ahead_only_without_references(spark):
    bookings = spark.createDataFrame([(1, 10, 100, d(1), d(2), None), (2, 10, 100, d(5), d(6), None)], BOOKINGS)
    payments = spark.createDataFrame([(7, 2)], "payment_id bigint, booking_id bigint")
    lines = spark.createDataFrame([], "service_id int, booking_id bigint")
    change, blockers = integrity.delete_unless_referenced(bookings, F.col("check_in_date") < d(3), payments, lines)
    assert blockers.count() == 0 and [r.booking_id for r in change.table.collect()] == [2]
    change, blockers = integrity.delete_unless_referenced(bookings, F.col("check_in_date") > d(3), payments, lines)
    assert [(r.booking_id, r.child_table, r.child_rows) for r in blockers.collect()] == [(2, "payments", 1)]


def test_check_rule_is_added_only_when_nothing_breaks_it(spark, scratch):
    store = TableStore(spark, scratch + "/rules")
    roster = spark.createDataFrame([(1, Decimal("100.00")), (2, None)], "employee_id bigint, salary decimal(10,2)")
    assert maintenance.add_check_rule(store, "staff", roster, "cap", "salary <= 60000.00").count() == 0
    assert [r.rule_name for r in store.read("table_rules").collect()] == ["cap"]
    high = spark.createDataFrame([(3, Decimal("70000.00"))], "employee_id bigint, salary decimal(10,2)")
    assert maintenance.add_check_rule(store, "staff", high, "cap2", "salary <= 60000.00").count() == 1
    assert [r.rule_name for r in store.read("table_rules").collect()] == ["cap"]


def test_identity_continues_after_the_last_issued_id(spark, scratch):
    store = TableStore(spark, scratch + "/ids")
    first = spark.createDataFrame([(5,), (3,)], "account_number bigint")
    out = maintenance.number_rows(store, "accounts", first, ["account_number"], "new_id", 20251, continue_sequence=True)
    assert sorted((r.account_number, r.new_id) for r in out.collect()) == [(3, 20251), (5, 20252)]
    second = spark.createDataFrame([(1,)], "account_number bigint")
    out = maintenance.number_rows(store, "accounts", second, ["account_number"], "new_id", 20251, continue_sequence=True)
    assert [(r.account_number, r.new_id) for r in out.collect()] == [(1, 20253)]


def test_sources_with_like_names_have_their_own_folders(spark):
    from rowsmith.session import job_root

    ends = "x" * 150
    sources = ["/d/hotel/a", "/d/hotel_a", f"/one/{ends}", f"/two/{ends}"]
    assert len({job_root(spark, "job", s) for s in sources}) == 4


def test_dates_with_any_white_space(spark):
    from rowsmith.functions.dates import parse_date

    rows = spark.createDataFrame([("\t2024-01-02\n",), (" 01-02-2024\r\n",)], "d string")
    assert {str(r[0]) for r in rows.select(parse_date("d")).collect()} == {"2024-01-02"}


def test_active_bookings_view_shows_later_files(spark, sf_small, scratch):
    for name in ("bookings", "guests", "rooms"):
        read_table(spark, sf_small, name).write.parquet(f"{scratch}/{name}.parquet")
    view = hotel_reports.active_bookings(spark, scratch)
    before, booking = view.count(), view.select("booking_id").first()[0]
    new = read_table(spark, sf_small, "bookings").where(F.col("booking_id") == booking).limit(1)
    new.withColumn("booking_id", F.lit(-1).cast("bigint")).write.mode("append").parquet(f"{scratch}/bookings.parquet")
    assert spark.table("active_bookings").count() == before + 1
