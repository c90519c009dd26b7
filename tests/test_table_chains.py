"""Changes that build on each other: every one reads what the last one stored."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rowsmith.plans import interest, maintenance, staff_migration
from rowsmith.plans.stored_rules import insert_checked, insert_query
from rowsmith.sources.store import TableStore
from rowsmith.sources.tables import read_table
from tests.oracle import assert_matches_sql

YEAR_ENDS = (dt.date(2025, 12, 31), dt.date(2026, 12, 31))


def test_yearly_interest_builds_on_the_last_posting(spark, sf_small, scratch):
    store = TableStore(spark, scratch, sf_small)
    stored = store.read("ledger_entries").count()
    for day in (*YEAR_ENDS, YEAR_ENDS[0], YEAR_ENDS[1]):
        entries = interest.post_interest(store, day)
    assert_matches_sql(entries.drop("transaction_id"), sf_small, interest.YEARLY_INTEREST_SQL)
    ledger, count = store.read("ledger_entries"), entries.count()
    new = ledger.join(entries.select("transaction_id"), "transaction_id", "left_semi")
    assert entries.select("transaction_id").distinct().count() == count == new.count() == store.read("ledger_audit").count()
    assert ledger.count() == stored + count
    last = entries.where(F.col("transaction_date") == F.lit(YEAR_ENDS[1])).select("account_id", F.col("balance_after").alias("balance"))
    assert store.read("bank_accounts").where("balance IS NOT NULL").select("account_id", "balance").exceptAll(last).isEmpty()


def test_inserted_queries_are_refused_whole(spark, sf_small, scratch):
    store = TableStore(spark, scratch, sf_small)
    entries = interest.post_interest(store, YEAR_ENDS[0])
    version, columns = store.last_version(), interest.POSTED
    fine = entries.select(*interest.POSTED).limit(3).withColumn("transaction_id", F.col("transaction_id") + 10**15)
    refused = {
        "3 target columns for 5 values": (fine, columns[:3]),
        "primary_key": (fine.unionByName(entries.select(*columns).limit(1)), columns),
        "foreign_key": (fine.withColumn("account_id", F.lit(-1)), columns),
    }
    for message, (query, names) in refused.items():
        with pytest.raises(ValueError, match=message):
            insert_query(store.begin(), "ledger_entries", query, names)
    assert store.last_version() == version
    commit = store.begin()
    insert_query(commit, "ledger_entries", fine, columns)
    before = store.read("ledger_entries").count()
    commit.publish()
    assert store.read("ledger_entries").count() == before + 3


def test_migrated_staff_keeps_its_keys(spark, sf_mid, scratch):
    store = TableStore(spark, scratch, sf_mid)
    roster, departments = read_table(spark, sf_mid, "staff_roster"), read_table(spark, sf_mid, "departments")
    migrated = staff_migration.migrate_staff(store, roster, departments)
    assert_matches_sql(migrated, sf_mid, staff_migration.MIGRATE_STAFF_SQL)
    count = migrated.count()
    person = "employee_id bigint, emp_name string, department_id bigint, manager_id bigint"
    for row, key in (((1, "A", None, None), "employee_id"), ((count + 1, "A", -5, None), "department_id"), ((count + 1, "A", None, -5), "manager_id")):
        with pytest.raises(ValueError, match=key):
            insert_checked(store, "staff_roster", spark.createDataFrame([row], person))
    insert_checked(store, "staff_roster", spark.createDataFrame([(count + 1, "A", None, 1), (count + 2, "B", None, count + 1)], person))
    assert store.read("staff_roster").count() == count + 2


def test_old_staff_table_stays_if_a_step_fails(spark, sf_small, scratch):
    store = TableStore(spark, scratch, sf_small)
    roster, departments = store.read("staff_roster"), store.read("departments")
    with pytest.raises(ValueError, match="departments.department_id"):
        staff_migration.migrate_staff(store, roster, departments.union(departments))
    too_high = roster.withColumn("salary", F.lit(Decimal("99999999999.00")))
    with pytest.raises(Exception, match="OVERFLOW"):
        staff_migration.migrate_staff(store, too_high, departments)
    assert store.read("staff_roster").exceptAll(roster).isEmpty() and store.read("staff_roster").count() == roster.count()


def test_two_guests_rooms_both_stay_occupied(spark, sf_small, scratch):
    store = TableStore(spark, scratch, sf_small)
    free = store.read("rooms").where("lower(trim(room_status)) = 'available'").select("room_id")
    booked = store.read("bookings").join(free, "room_id", "left_semi").select("customer_id", "room_id").distinct()
    first, second = (r.customer_id for r in booked.groupBy("customer_id").count().orderBy("count", "customer_id").limit(2).collect())
    for guest in (first, second):
        maintenance.occupy_rooms_of(store, guest)
    rooms = booked.where(F.col("customer_id").isin(first, second)).join(store.read("rooms"), "room_id")
    assert {r.room_status for r in rooms.collect()} == {"Occupied"}


def test_inserts_keep_stored_check_rules(spark, scratch):
    store = TableStore(spark, scratch)
    staff = "employee_id bigint, salary decimal(10,2)"
    commit = store.begin()
    commit.write("staff", spark.createDataFrame([(1, Decimal("100.00"))], staff))
    commit.publish()
    assert maintenance.add_check_rule(store, "staff", store.read("staff"), "cap", "salary <= 60000.00").isEmpty()
    with pytest.raises(ValueError, match="rule cap"):
        insert_checked(store, "staff", spark.createDataFrame([(2, Decimal("5.00")), (3, Decimal("60000.01"))], staff))
    insert_checked(store, "staff", spark.createDataFrame([(2, None), (3, Decimal("60000.00"))], staff))
    assert sorted(r.employee_id for r in store.read("staff").collect()) == [1, 2, 3]
