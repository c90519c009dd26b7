"""Integrity reports and guarded statements over the hotel, staff and bank tables.

The tables declare keys, references, lengths and checks that Parquet does not
enforce. These jobs report every breach, and the guarded statements refuse a
whole insert or delete when any row would break a rule.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.text import text_key
from rowsmith.operators.changes import Change, conform, delete_where
from rowsmith.operators.constraints import (
    blocked_deletes,
    check_breaches,
    key_breaches,
    length_breaches,
    null_counts,
    orphan_counts,
)
from rowsmith.plans.publishing import job_store
from rowsmith.sources.tables import FOREIGN_KEYS, LENGTH_LIMITS, read_table


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# ------------------------------------------------------------------ primary keys

KEYED_TABLES = {
    "rooms": "room_id",
    "guests": "customer_id",
    "bookings": "booking_id",
    "payments": "payment_id",
    "staff_roster": "employee_id",
    "bank_accounts": "account_id",
    "ledger_entries": "transaction_id",
    "transfer_requests": "request_id",
}

CHECK_PRIMARY_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {k} AS key_value, count(*) AS row_count FROM {t} "
    f"GROUP BY {k} HAVING {k} IS NULL OR count(*) > 1"
    for t, k in KEYED_TABLES.items()
)


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL or repeated key values of every keyed table, with their row counts."""
    return _union(
        [
            key_breaches(read_table(spark, source_dir, t).select(k), k).select(
                F.lit(t).alias("table_name"), F.col("key_value").cast("bigint"), "row_count"
            )
            for t, k in KEYED_TABLES.items()
        ]
    )


# ------------------------------------------------------------------ unique emails

CHECK_UNIQUE_EMAILS_SQL = """
    SELECT rtrim(lower(email)) AS email, count(*) AS row_count FROM guests
    GROUP BY 1 HAVING count(*) > 1
"""


def check_unique_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    """Guest emails, compared ignoring case and trailing blanks, used twice or more.

    NULL counts as one value, so two NULL emails break uniqueness too.
    """
    guests = read_table(spark, source_dir, "guests").select("email")
    counts = guests.groupBy(text_key("email").alias("email")).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where(F.col("row_count") > 1)


# ------------------------------------------------------------------ required columns

REQUIRED_COLUMNS = {
    "bookings": ["room_id", "check_out_date", "total_amount"],
    "payments": ["amount", "payment_date"],
    "ledger_entries": ["amount", "transaction_type"],
}

CHECK_REQUIRED_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM {t}"
    for t, cols in REQUIRED_COLUMNS.items()
    for c in cols
)


def check_required_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of the columns later jobs need, zero counts included."""
    return _union(
        [
            null_counts(read_table(spark, source_dir, t).select(*cols), cols).select(
                F.lit(t).alias("table_name"), "column_name", "null_rows"
            )
            for t, cols in REQUIRED_COLUMNS.items()
        ]
    )


# ------------------------------------------------------------------ booking dates

CHECK_BOOKING_DATES_SQL = """
    SELECT DISTINCT booking_id, check_in_date, check_out_date FROM bookings
    WHERE check_in_date >= check_out_date
"""


def check_booking_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct booking rows breaking ``check_in_date < check_out_date``."""
    bookings = read_table(spark, source_dir, "bookings").select("booking_id", "check_in_date", "check_out_date")
    return check_breaches(bookings, F.col("check_in_date") < F.col("check_out_date")).distinct()


# ------------------------------------------------------------------ foreign keys

CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS child_table, '{cc}' AS child_column, {cc} AS key_value, count(*) AS row_count "
    f"FROM {c} WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL) "
    f"GROUP BY {cc}"
    for c, cc, p, pc in FOREIGN_KEYS
)


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """References with no parent row, with the number of child rows carrying each."""
    frames = []
    for child, child_col, parent, parent_col in FOREIGN_KEYS:
        orphans = orphan_counts(
            read_table(spark, source_dir, child).select(child_col),
            child_col,
            read_table(spark, source_dir, parent).select(parent_col),
            parent_col,
        )
        frames.append(
            orphans.select(
                F.lit(child).alias("child_table"),
                F.lit(child_col).alias("child_column"),
                F.col("key_value").cast("bigint"),
                "row_count",
            )
        )
    return _union(frames)


# ------------------------------------------------------------------ length limits

LENGTH_CHECKED = {
    "guests": "customer_id",
    "rooms": "room_id",
    "payments": "payment_id",
    "hotel_services": "service_id",
    "staff_roster": "employee_id",
}

CHECK_LENGTH_LIMITS_SQL = " UNION ALL ".join(
    f"SELECT DISTINCT '{t}' AS table_name, '{c}' AS column_name, CAST({k} AS BIGINT) AS row_key, "
    f"CAST(length({c}) AS INTEGER) AS length FROM {t} WHERE length({c}) > {n}"
    for t, k in LENGTH_CHECKED.items()
    for c, n in LENGTH_LIMITS[t].items()
)


def check_length_limits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text values longer than their declared limit; repeated rows count once."""
    frames = []
    for table, key in LENGTH_CHECKED.items():
        limits = LENGTH_LIMITS[table]
        rows = read_table(spark, source_dir, table).select(key, *limits)
        frames.append(
            length_breaches(rows, key, limits)
            .distinct()
            .select(F.lit(table).alias("table_name"), "column_name", F.col("row_key").cast("bigint"), "length")
        )
    return _union(frames)


# ------------------------------------------------------------------ validated insert

BOOKING_COLUMNS = ["booking_id", "customer_id", "room_id", "check_in_date", "check_out_date", "total_amount"]

VALIDATED_BOOKING_INSERT_SQL = """
    WITH batch AS (SELECT * FROM booking_changes WHERE op = 'INSERT'),
    twice AS (SELECT booking_id FROM batch GROUP BY booking_id HAVING count(*) > 1)
    SELECT change_seq, booking_id, 'primary_key' AS rule FROM batch
    WHERE booking_id IS NULL OR booking_id IN (SELECT booking_id FROM bookings WHERE booking_id IS NOT NULL)
       OR booking_id IN (SELECT booking_id FROM twice)
    UNION ALL
    SELECT change_seq, booking_id, 'guest_reference' FROM batch
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM guests WHERE customer_id IS NOT NULL)
    UNION ALL
    SELECT change_seq, booking_id, 'room_reference' FROM batch
    WHERE room_id IS NOT NULL AND room_id NOT IN (SELECT room_id FROM rooms WHERE room_id IS NOT NULL)
    UNION ALL
    SELECT change_seq, booking_id, 'dates' FROM batch WHERE check_in_date >= check_out_date
"""


def booking_batch_violations(
    batch: DataFrame, bookings: DataFrame, guests: DataFrame, rooms: DataFrame, row_id: str
) -> DataFrame:
    """Rule breaches of a booking batch checked against existing plus new rows.

    Rules: primary_key (id NULL, already stored, or twice in the batch),
    guest_reference, room_reference and dates. Columns: ``row_id``, booking_id, rule.
    """
    # Of the stored ids only those in the batch matter.
    ids = batch.select(F.col("booking_id").alias("_id")).distinct()
    existing = bookings.select(F.col("booking_id").alias("_id")).join(ids, "_id", "left_semi").distinct()
    repeated = batch.groupBy(F.col("booking_id").alias("_id")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    clashes = existing.unionByName(repeated.select("_id")).distinct().withColumn("_clash", F.lit(True))
    guest_ids = guests.select(F.col("customer_id").alias("_g")).distinct().withColumn("_has_guest", F.lit(True))
    room_ids = rooms.select(F.col("room_id").alias("_r")).distinct().withColumn("_has_room", F.lit(True))
    flagged = (
        batch.join(clashes, F.col("booking_id") == F.col("_id"), "left")
        .join(guest_ids, F.col("customer_id") == F.col("_g"), "left")
        .join(room_ids, F.col("room_id") == F.col("_r"), "left")
    )
    rules = F.array(
        F.when(F.col("booking_id").isNull() | F.col("_clash").isNotNull(), F.lit("primary_key")),
        F.when(F.col("customer_id").isNotNull() & F.col("_has_guest").isNull(), F.lit("guest_reference")),
        F.when(F.col("room_id").isNotNull() & F.col("_has_room").isNull(), F.lit("room_reference")),
        F.when(F.col("check_in_date") >= F.col("check_out_date"), F.lit("dates")),
    )
    return flagged.select(row_id, "booking_id", F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"))


def validated_booking_insert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Insert every INSERT image of the change log as one all-or-nothing statement.

    Returns the breaches; the batch is appended only when there are none.
    """
    changes = read_table(spark, source_dir, "booking_changes")
    batch = changes.where(F.col("op") == "INSERT").select("change_seq", *BOOKING_COLUMNS)
    bookings = read_table(spark, source_dir, "bookings")
    violations = booking_batch_violations(
        batch, bookings, read_table(spark, source_dir, "guests"), read_table(spark, source_dir, "rooms"), "change_seq"
    )
    store = job_store(spark, "validated_booking_insert", source_dir)
    commit = store.begin()
    path = commit.write("insert_violations", violations)
    refused = spark.read.parquet(path)
    if refused.isEmpty():
        commit.append("bookings", conform(batch, bookings.schema), onto_source=True)
    commit.publish()
    return refused


# ------------------------------------------------------------------ restricted delete

RESTRICT_BOOKING_DELETE_SQL = """
    WITH t AS (SELECT DISTINCT booking_id FROM bookings
               WHERE check_in_date BETWEEN DATE '2023-02-01' AND DATE '2023-02-28')
    SELECT booking_id, 'payments' AS child_table, count(*) AS child_rows FROM payments
    WHERE booking_id IN (SELECT booking_id FROM t) GROUP BY booking_id
    UNION ALL
    SELECT booking_id, 'booking_services', count(*) FROM booking_services
    WHERE booking_id IN (SELECT booking_id FROM t) GROUP BY booking_id
"""


def delete_unless_referenced(
    bookings: DataFrame, targets_predicate, payments: DataFrame, services: DataFrame
) -> tuple[Change | None, DataFrame]:
    """Delete matching bookings only if no payment or service line references them.

    Returns the change (None when refused) and the blocking references.
    """
    change = delete_where(bookings, targets_predicate)
    blockers = blocked_deletes(
        change.deleted,
        "booking_id",
        {"payments": (payments, "booking_id"), "booking_services": (services, "booking_id")},
    )
    return change, blockers


def restrict_booking_delete(spark: SparkSession, source_dir: str) -> DataFrame:
    """Try to delete the February 2023 check-ins; refused while children reference them."""
    bookings = read_table(spark, source_dir, "bookings")
    in_february = F.col("check_in_date").between(F.lit(dt.date(2023, 2, 1)), F.lit(dt.date(2023, 2, 28)))
    change, blockers = delete_unless_referenced(
        bookings,
        in_february,
        read_table(spark, source_dir, "payments"),
        read_table(spark, source_dir, "booking_services"),
    )
    store = job_store(spark, "restrict_booking_delete", source_dir)
    commit = store.begin()
    path = commit.write("delete_blockers", blockers)
    blocked = spark.read.parquet(path)
    if blocked.isEmpty():
        commit.write("bookings", change.table)
    commit.publish()
    return blocked
