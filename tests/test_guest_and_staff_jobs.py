"""Guest accounts, hierarchies and stored keys on small hand-built tables."""

from __future__ import annotations

import datetime as dt

import pytest

from rowsmith.operators.hierarchy import reporting_lines
from rowsmith.plans.guest_accounts import ARCHIVED_TABLES, archive_bookings, bookings_of_email, merge_guests
from rowsmith.plans.occupancy import clashing_stays, nights_sold
from rowsmith.plans.stored_rules import add_keys, insert_checked
from rowsmith.sources.store import TableStore

STAYS = "booking_id long, room_id long, check_in_date date, check_out_date date"


def test_reporting_lines_with_circles_and_unknown_managers(spark):
    # 1 heads 2 to 6 in one long line; 10, 11 and 12 form a circle that 13 and 14 lead to; 20 has an unknown manager.
    managers = {1: None, 2: 1, 3: 2, 4: 3, 5: 4, 6: 5, 10: 11, 11: 12, 12: 10, 13: 10, 14: 13, 20: 99, 21: 20, 30: 30}
    people = spark.createDataFrame(list(managers.items()), "id long, boss long")
    got = {r["id"]: (r["level"], r["head_id"], r["reports"]) for r in reporting_lines(people, "id", "boss").collect()}
    assert [got[i] for i in range(1, 7)] == [(i - 1, 1, 6 - i) for i in range(1, 7)]
    assert [got[i] for i in (10, 11, 12, 13, 14)] == [(None, None, n) for n in (4, 4, 4, 1, 0)]
    assert [got[i] for i in (20, 21, 30)] == [(None, None, 1), (None, None, 0), (None, None, 0)]
    assert reporting_lines(people.limit(0), "id", "boss").count() == 0


def test_clashing_stays_of_any_length_are_found_once(spark):
    day = dt.date(2025, 1, 1)
    rows = [(1, 0, 400), (2, 30, 31), (3, 31, 90), (4, 400, 401), (5, 5, 5)]
    stays = spark.createDataFrame([(i, 7, day + dt.timedelta(a), day + dt.timedelta(b)) for i, a, b in rows], STAYS)
    got = sorted((r[1], r[2], r[3]) for r in clashing_stays(stays).collect())
    assert got == [(1, 2, 1), (1, 3, 59)]
    assert nights_sold(stays).groupBy().sum("nights").first()[0] == 401


def test_merging_guests_again_merges_nothing(spark, scratch):
    store = TableStore(spark, scratch + "/guests")
    # Invented addresses.
    guests = spark.createDataFrame([(3, "A@x.example "), (1, "a@X.example"), (2, None), (4, "  "), (5, None)], "customer_id long, email string")
    bookings = spark.createDataFrame([(7, 3), (7, 3), (8, 1), (9, 99)], "booking_id long, customer_id long")
    first = {tuple(r) for r in merge_guests(store, guests, bookings).collect()}
    assert first == {(1, 1, 0), (2, 2, 0), (3, 1, 2), (4, 4, 0), (5, 5, 0)}
    assert sorted(r.customer_id for r in store.read("bookings").collect()) == [1, 1, 1, 99]
    again = merge_guests(store, store.read("guests"), store.read("bookings"))
    assert again.count() == 4 and again.where("customer_id != surviving_id").isEmpty()


def test_shared_email_is_an_error(spark):
    guests = spark.createDataFrame([(1, "a@x.example"), (2, "A@x.example")], "customer_id long, email string")
    bookings = spark.createDataFrame([(7, 1)], "booking_id long, customer_id long")
    with pytest.raises(ValueError):
        bookings_of_email(guests, bookings, "a@x.example")
    assert bookings_of_email(guests, bookings, "b@x.example").isEmpty()


def test_archiving_again_moves_nothing(spark, scratch):
    store = TableStore(spark, scratch + "/archive")
    old, new = dt.date(2023, 5, 1), dt.date(2024, 5, 1)
    live = {
        "bookings": spark.createDataFrame([(1, old), (1, old), (2, old), (2, new), (3, None)], "booking_id long, check_out_date date"),
        "payments": spark.createDataFrame([(1, 5), (2, 6), (9, 7)], "booking_id long, payment_id long"),
        "booking_services": spark.createDataFrame([(3, 1)], "booking_id long, service_id int"),
    }
    cutoff = dt.date(2024, 1, 1)
    assert [tuple(r) for r in archive_bookings(store, live, cutoff).collect()] == [(1, 2, 1, 0)]
    for _ in range(2):
        sizes = [(store.read(t).count(), store.read(f"archived_{t}").count()) for t in ARCHIVED_TABLES]
        assert sizes == [(3, 2), (2, 1), (1, 0)]
        assert archive_bookings(store, {t: store.read(t) for t in ARCHIVED_TABLES}, cutoff).isEmpty()


def test_added_keys_refuse_later_rows(spark, scratch):
    store = TableStore(spark, scratch + "/keys")
    tables = {
        "rooms": spark.createDataFrame([(1,), (2,)], "room_id long"),
        "bookings": spark.createDataFrame([(10, 1), (10, None)], "booking_id long, room_id long"),
    }
    commit = store.begin()
    for name, table in tables.items():
        commit.write(name, table)
    commit.publish()
    keys = add_keys(store, tables, {"rooms": "room_id", "bookings": "booking_id"}, (("bookings", "room_id", "rooms", "room_id"),))
    assert {(r.column_name, r.kind, r.breaking_rows, r.added) for r in keys.collect()} == {
        ("room_id", "primary_key", 0, True), ("booking_id", "primary_key", 2, False), ("room_id", "foreign_key", 0, True),
    }
    insert_checked(store, "rooms", spark.createDataFrame([(3,)], "room_id long"))
    for table, row in (("rooms", (3,)), ("rooms", (None,)), ("bookings", (11, 4))):
        with pytest.raises(ValueError):
            insert_checked(store, table, spark.createDataFrame([row], tables[table].schema))
    insert_checked(store, "bookings", spark.createDataFrame([(10, 3)], tables["bookings"].schema))
    assert (store.read("rooms").count(), store.read("bookings").count()) == (3, 3)
