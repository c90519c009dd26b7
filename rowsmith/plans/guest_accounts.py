"""Guests and what they owe: payments against charges, merged registrations, archived stays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.text import same_text, text_key
from rowsmith.operators.dedupe import rows_unique_by_key
from rowsmith.operators.relational import single_value
from rowsmith.plans.common import CLEAN_BOOKINGS_SQL, clean_bookings
from rowsmith.plans.hotel_changes import post_charges
from rowsmith.plans.publishing import job_store
from rowsmith.sources.store import TableStore
from rowsmith.sources.tables import read_table

# ------------------------------------------------------------------ payments

def reconcile_booking_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each booking owes, services included, against what was paid.

    Payments of no booking in the report are published as ``unmatched_payments``.
    """
    owed = post_charges(clean_bookings(spark, source_dir), read_table(spark, source_dir, "booking_services"))
    owed = owed.select("booking_id", F.col("new_total").alias("charged"))
    payments = read_table(spark, source_dir, "payments").dropDuplicates(["payment_id"])
    commit = job_store(spark, "reconcile_booking_payments", source_dir).begin()
    commit.write("unmatched_payments", payments.join(owed, "booking_id", "left_anti"))
    paid = payments.groupBy("booking_id").agg(F.sum("amount").alias("paid"))
    zero = F.lit(0).cast("decimal(38,2)")
    due = F.col("balance_due")
    report = (
        owed.join(paid, "booking_id", "left")
        .withColumn("paid", F.coalesce(F.col("paid").cast("decimal(38,2)"), zero))
        .withColumn("balance_due", (F.col("charged") - F.col("paid")).cast("decimal(38,2)"))
        .withColumn("status", F.when(due == 0, "settled").when(due > 0, "underpaid").when(due < 0, "overpaid"))
    )
    path = commit.write("booking_balances", report)
    commit.publish()
    return spark.read.parquet(path)


RECONCILE_BOOKING_PAYMENTS_SQL = f"""
    WITH b AS ({CLEAN_BOOKINGS_SQL}),
    c AS (SELECT booking_id, sum(total_price * quantity) AS s FROM booking_services GROUP BY booking_id),
    p AS (SELECT booking_id, sum(amount) AS s
          FROM (SELECT DISTINCT ON (payment_id) * FROM payments) GROUP BY booking_id),
    r AS (SELECT b.booking_id, CAST(total_amount + coalesce(c.s, 0) AS DECIMAL(38,2)) AS charged,
                 CAST(coalesce(p.s, 0) AS DECIMAL(38,2)) AS paid
          FROM b LEFT JOIN c ON c.booking_id = b.booking_id LEFT JOIN p ON p.booking_id = b.booking_id)
    SELECT *, charged - paid AS balance_due,
           CASE WHEN charged = paid THEN 'settled' WHEN charged > paid THEN 'underpaid'
                WHEN charged < paid THEN 'overpaid' END AS status
    FROM r
"""


# ------------------------------------------------------------------ registrations

def surviving_guests(guests: DataFrame) -> DataFrame:
    """``customer_id`` and ``surviving_id``, the first guest with the same email; own id without an email."""
    keyed = guests.select("customer_id", F.nullif(text_key("email"), F.lit("")).alias("email"))
    first = keyed.where("email IS NOT NULL").groupBy("email").agg(F.min("customer_id").alias("first_id"))
    return keyed.join(first, "email", "left").select("customer_id", F.coalesce("first_id", "customer_id").alias("surviving_id"))


def merge_guests(store: TableStore, guests: DataFrame, bookings: DataFrame) -> DataFrame:
    """Merge guests of one email into the first of them and move their bookings there.

    Publishes both tables in one commit. Returns every guest with ``surviving_id``
    and the number of bookings taken from it.
    """
    spark = store.spark
    commit = store.begin()
    survivors = spark.read.parquet(commit.write("guest_merges", surviving_guests(guests)))
    merged = survivors.where("customer_id != surviving_id")
    commit.write("guests", guests.join(merged, "customer_id", "left_anti").select(guests.columns))
    moved = bookings.join(merged, "customer_id", "left").withColumn("customer_id", F.coalesce("surviving_id", "customer_id"))
    commit.write("bookings", moved.select(bookings.columns))
    commit.publish()
    counts = bookings.join(merged, "customer_id", "left_semi").groupBy("customer_id").agg(F.count("*").alias("n"))
    return survivors.join(counts, "customer_id", "left").select(
        "customer_id", "surviving_id", F.coalesce("n", F.lit(0).cast("bigint")).alias("bookings_moved")
    )


def merge_duplicate_guests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge guests who registered several times under one email."""
    store = job_store(spark, "merge_duplicate_guests", source_dir)
    return merge_guests(store, read_table(spark, source_dir, "guests"), read_table(spark, source_dir, "bookings"))


MERGE_DUPLICATE_GUESTS_SQL = """
    WITH g AS (SELECT customer_id, nullif(rtrim(lower(email), ' '), '') AS email FROM guests),
    s AS (SELECT customer_id, CASE WHEN email IS NULL THEN customer_id
                                   ELSE min(customer_id) OVER (PARTITION BY email) END AS surviving_id FROM g)
    SELECT customer_id, surviving_id,
           CASE WHEN customer_id = surviving_id THEN 0
                ELSE (SELECT count(*) FROM bookings b WHERE b.customer_id = s.customer_id) END AS bookings_moved
    FROM s
"""


def bookings_of_email(guests: DataFrame, bookings: DataFrame, email: str) -> DataFrame:
    """Bookings of the one guest with ``email``; an error when several guests share it.

    Only booking ids of that guest are checked for conflicting copies.
    """
    guest = single_value(guests.where(same_text("email", email)), "customer_id")
    own = F.col("customer_id") == F.lit(guest).cast("bigint")
    ids = bookings.where(own).select("booking_id").distinct()
    return rows_unique_by_key(bookings.join(ids, "booking_id", "left_semi"), "booking_id").where(own)


def bookings_by_guest_email(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings of the corporate travel desk, found by its email."""
    tables = [read_table(spark, source_dir, t) for t in ("guests", "bookings")]
    return bookings_of_email(*tables, "travel.desk@corp.example")


BOOKINGS_BY_GUEST_EMAIL_SQL = f"""
    WITH b AS ({CLEAN_BOOKINGS_SQL})
    SELECT * FROM b
    WHERE customer_id = (SELECT customer_id FROM guests WHERE rtrim(lower(email), ' ') = 'travel.desk@corp.example')
"""


# ------------------------------------------------------------------ archive

ARCHIVED_TABLES = {"bookings": "booking_rows", "payments": "payment_rows", "booking_services": "service_rows"}


def archive_bookings(store: TableStore, live: dict[str, DataFrame], cutoff: dt.date, afresh: bool = False) -> DataFrame:
    """Move bookings that ended before ``cutoff``, with their payments and services, to archives.

    ``live`` holds the three live tables. A booking moves when every row that
    carries its id ended before the cut-off. The rows are added to the archives
    of ``store``, or replace them with ``afresh``; live tables and archives are
    published in one commit. Returns the moved bookings with their row counts.
    """
    spark = store.spark
    ended = F.coalesce(F.col("check_out_date") < F.lit(cutoff), F.lit(False))
    past = live["bookings"].groupBy("booking_id").agg(F.min(ended).alias("ended")).where("ended").select("booking_id")
    commit = store.begin()
    report = past = spark.read.parquet(commit.write("last_archived", past))
    for name, counted in ARCHIVED_TABLES.items():
        rows = live[name]
        moved = rows.join(past, "booking_id", "left_semi").select(rows.columns)
        archive = commit.write if afresh else commit.append
        moved = spark.read.parquet(archive(f"archived_{name}", moved))
        commit.write(name, rows.join(past, "booking_id", "left_anti").select(rows.columns))
        counts = moved.groupBy("booking_id").agg(F.count("*").alias(counted))
        report = report.join(counts, "booking_id", "left")
    commit.publish()
    return report.fillna(0)


def archive_past_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive the bookings that ended before 2024, starting from the raw tables."""
    live = {name: read_table(spark, source_dir, name) for name in ARCHIVED_TABLES}
    return archive_bookings(job_store(spark, "archive_past_bookings", source_dir), live, dt.date(2024, 1, 1), afresh=True)


ARCHIVE_PAST_BOOKINGS_SQL = """
    WITH a AS (SELECT booking_id, count(*) AS booking_rows FROM bookings GROUP BY booking_id
               HAVING bool_and(coalesce(check_out_date < DATE '2024-01-01', false))),
    p AS (SELECT booking_id, count(*) AS n FROM payments GROUP BY booking_id),
    s AS (SELECT booking_id, count(*) AS n FROM booking_services GROUP BY booking_id)
    SELECT a.booking_id, booking_rows, coalesce(p.n, 0) AS payment_rows, coalesce(s.n, 0) AS service_rows
    FROM a LEFT JOIN p ON p.booking_id = a.booking_id LEFT JOIN s ON s.booking_id = a.booking_id
"""
