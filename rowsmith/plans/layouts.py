"""Layout jobs: the ledger in date order, rooms by type, a guest name lookup and a word index."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.plans.publishing import job_store
from rowsmith.sources.layout import (
    ROWS_PER_FILE,
    postings,
    read_text_partition,
    sorted_by,
    write_partitioned_by_text,
)
from rowsmith.sources.tables import read_table

WEEK = (dt.date(2025, 3, 1), dt.date(2025, 3, 7))


def write_ledger_sorted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every ledger row ordered by date then amount; read one week back.

    The date range is pushed into the Parquet reader, which skips row groups
    whose date statistics fall outside it.
    """
    ledger = read_table(spark, source_dir, "ledger_entries")
    store = job_store(spark, "write_ledger_sorted", source_dir)
    commit = store.begin()
    path = commit.write(
        "ledger_entries",
        sorted_by(ledger, ["transaction_date", "amount"]),
        shape=lambda w: w.option("maxRecordsPerFile", ROWS_PER_FILE),
    )
    commit.publish()
    start, end = WEEK
    return spark.read.parquet(path).where(F.col("transaction_date").between(F.lit(start), F.lit(end)))


WRITE_LEDGER_SORTED_SQL = """
    SELECT * FROM ledger_entries WHERE transaction_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-07'
"""


def write_rooms_partitioned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write rooms partitioned by room type; read the suites back from one folder."""
    rooms = read_table(spark, source_dir, "rooms")
    store = job_store(spark, "write_rooms_partitioned", source_dir)
    commit = store.begin()
    path = commit.path_for("rooms_by_type")
    write_partitioned_by_text(rooms, path, "room_type", "room_type_key")
    commit.adopt("rooms_by_type", [path])
    commit.publish()
    return read_text_partition(spark, path, "room_type", "room_type_key", "Suite").select(
        "room_id", "room_type", "price_per_night", "room_status"
    )


WRITE_ROOMS_PARTITIONED_SQL = """
    SELECT room_id, room_type, price_per_night, room_status FROM rooms WHERE rtrim(lower(room_type)) = 'suite'
"""


def build_guest_name_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write (customer_name, customer_id) sorted by name, so one name reads little data.

    Names come with Bloom filters, which let the reader skip row groups whose range
    of names holds the one sought but that do not have it.
    """
    guests = read_table(spark, source_dir, "guests").where(F.col("customer_name").isNotNull())
    store = job_store(spark, "build_guest_name_lookup", source_dir)
    commit = store.begin()
    path = commit.write(
        "guest_names",
        sorted_by(guests.select("customer_name", "customer_id"), ["customer_name"]),
        shape=lambda w: w.option("maxRecordsPerFile", ROWS_PER_FILE).option("parquet.bloom.filter.enabled#customer_name", "true"),
    )
    commit.publish()
    return spark.read.parquet(path)


def lookup_guest_ids(spark: SparkSession, lookup_path: str, name: str) -> DataFrame:
    """Ids of guests named exactly ``name``, read through the sorted lookup."""
    return spark.read.parquet(lookup_path).where(F.col("customer_name") == F.lit(name)).select("customer_id")


BUILD_GUEST_NAME_LOOKUP_SQL = """
    SELECT customer_name, customer_id FROM guests WHERE customer_name IS NOT NULL
"""


def text_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word postings over payment methods and room types and statuses."""
    payments = read_table(spark, source_dir, "payments").select("payment_id", "payment_method")
    rooms = read_table(spark, source_dir, "rooms").select("room_id", "room_type", "room_status")
    return postings(payments, "payments", "payment_id", ["payment_method"]).unionByName(
        postings(rooms, "rooms", "room_id", ["room_type", "room_status"])
    )


def build_text_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the word index in the order of words and row keys, so that a common word fills several files."""
    store = job_store(spark, "build_text_postings", source_dir)
    commit = store.begin()
    path = commit.write(
        "text_postings",
        sorted_by(text_postings(spark, source_dir), ["term", "row_key"]),
        shape=lambda w: w.option("maxRecordsPerFile", ROWS_PER_FILE),
    )
    commit.publish()
    return spark.read.parquet(path)


_WORDS = "list_distinct(list_transform(regexp_extract_all({c}, '[\\p{{L}}\\p{{N}}]+'), lambda w: lower(w)))"

BUILD_TEXT_POSTINGS_SQL = f"""
    SELECT DISTINCT 'payments' AS table_name, 'payment_method' AS column_name, unnest({_WORDS.format(c='payment_method')}) AS term,
           payment_id AS row_key FROM payments
    UNION ALL
    SELECT DISTINCT 'rooms', 'room_type', unnest({_WORDS.format(c='room_type')}), room_id FROM rooms
    UNION ALL
    SELECT DISTINCT 'rooms', 'room_status', unnest({_WORDS.format(c='room_status')}), room_id FROM rooms
"""


def payment_method_search_indexed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cash payments found through the word index rather than by scanning text.

    The postings table is written laid out by term, so the term filter reads
    few row groups; the matching payment ids are semi-joined back to payments.
    """
    from rowsmith.sources.layout import search_postings

    index = build_text_postings(spark, source_dir)
    keys = search_postings(index, "payments", "payment_method", "cash").distinct()
    payments = read_table(spark, source_dir, "payments").select("payment_id", "booking_id", "payment_method")
    return payments.join(keys, F.col("payment_id") == F.col("row_key"), "left_semi").distinct()


PAYMENT_METHOD_SEARCH_INDEXED_SQL = """
    SELECT DISTINCT payment_id, booking_id, payment_method FROM payments
    WHERE list_contains(list_transform(regexp_extract_all(payment_method, '[\\p{L}\\p{N}]+'), lambda w: lower(w)), 'cash')
"""
