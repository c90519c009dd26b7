"""Keyed updates, deletes, inserts and schema changes on the stored tables.

Parquet files are immutable, so each statement reads the current table,
derives the new one in a single projection, and publishes it as a new version
(``rowsmith.sources.store``). Statements that a database would hand to its
triggers also publish the before and after images of the rows they touched.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.money import money
from rowsmith.functions.text import same_text
from rowsmith.operators.changes import Change, conform, delete_all, delete_where, update_where
from rowsmith.operators.constraints import check_breaches
from rowsmith.operators.schema_ops import (
    add_columns,
    apply_defaults,
    assign_identity,
    change_column_type,
    drop_column,
)
from rowsmith.plans.publishing import append_rows, job_store, publish_change
from rowsmith.sources.store import TableStore
from rowsmith.sources.tables import read_table, schema_of


def update_by_keys(df: DataFrame, key: str, keys: DataFrame, assignments: dict) -> Change:
    """``UPDATE t SET .. WHERE key IN (SELECT ..)``: each row updated once.

    The subquery keys are made distinct before the join, so a row named by many
    subquery rows is still one row, and the join meets one row per key.
    """
    marks = keys.select(F.col(keys.columns[0]).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    marks = marks.withColumn("_hit", F.lit(True))
    joined = df.join(marks, F.col(key) == F.col("_key"), "left")
    change = update_where(joined, F.col("_hit"), assignments)
    cols = df.columns
    return Change(change.table.select(*cols), change.inserted.select(*cols), change.deleted.select(*cols))


# ------------------------------------------------------------------ updates

def set_room_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Put every family room under maintenance and publish the rooms table."""
    rooms = read_table(spark, source_dir, "rooms")
    change = update_where(rooms, same_text("room_type", "Family Room"), {"room_status": F.lit("Maintenance")})
    return publish_change(job_store(spark, "set_room_status", source_dir), "rooms", change, report_images=True)


def debit_accounts_above(spark: SparkSession, source_dir: str) -> DataFrame:
    """Debit 50.00 from every account holding more than 5000.00."""
    accounts = read_table(spark, source_dir, "bank_accounts")
    change = update_where(
        accounts,
        F.col("balance") > money("5000.00"),
        {"balance": F.col("balance") - money("50.00")},
    )
    return publish_change(
        job_store(spark, "debit_accounts_above", source_dir), "bank_accounts", change, report_images=True
    )


def occupy_rooms_of(store: TableStore, customer_id: int) -> DataFrame:
    """Mark as occupied every room the guest has booked, each room once; other rooms stay as the store has them."""
    booked = store.read("bookings").where(F.col("customer_id") == customer_id).select("room_id")
    change = update_by_keys(store.read("rooms"), "room_id", booked, {"room_status": F.lit("Occupied")})
    return publish_change(store, "rooms", change, report_images=True)


def occupy_rooms_of_guest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mark the rooms booked by the corporate travel desk (guest 20001) occupied."""
    return occupy_rooms_of(job_store(spark, "occupy_rooms_of_guest", source_dir), 20001)


def validate_balance_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Debit 1000.00 from every account, refusing rows that would end at or below 0.

    A refused row keeps its balance and gets a reason; every other row, NULL
    balances included, takes the proposed value.
    """
    accounts = read_table(spark, source_dir, "bank_accounts")
    proposed = F.col("balance") - money("1000.00")
    refused = F.coalesce(proposed <= F.lit(0), F.lit(False))
    decided = accounts.withColumns(
        {
            "refused": refused,
            "reason": F.when(refused, F.lit("non-positive balance")),
            "balance": F.when(refused, F.col("balance")).otherwise(proposed).cast("decimal(10,2)"),
        }
    )
    store = job_store(spark, "validate_balance_updates", source_dir)
    commit = store.begin()
    commit.write("bank_accounts", decided.select(*accounts.columns))
    commit.write("refused_balance_updates", decided.where("refused"))
    commit.publish()
    return decided.select("account_id", "balance", "refused", "reason")


# ------------------------------------------------------------------ deletes

def delete_bookings_where(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delete bookings that check out before they check in; unknown dates stay."""
    bookings = read_table(spark, source_dir, "bookings")
    change = delete_where(bookings, F.col("check_out_date") < F.col("check_in_date"))
    store = job_store(spark, "delete_bookings_where", source_dir)
    return publish_change(store, "bookings", change, extra={"bookings_deleted": change.deleted})


def clear_transfer_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Empty the transfer request table, keeping its schema; report the rows removed."""
    requests = read_table(spark, source_dir, "transfer_requests")
    change = delete_all(requests)
    left = publish_change(job_store(spark, "clear_transfer_requests", source_dir), "transfer_requests", change)
    report = [("transfer_requests", change.deleted.count(), left.count())]
    return spark.createDataFrame(report, "table_name string, rows_deleted bigint, rows_left bigint")


# ------------------------------------------------------------------ inserts

NEW_GUESTS = [
    {"customer_id": 9000000000001, "customer_name": "Test Guest One", "email": "one@guest.test"},
    {"customer_id": 9000000000002, "customer_name": "Test Guest Two", "email": None},
]


def append_guest_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append two literal guests to the raw guests; the columns they omit are NULL."""
    batch = spark.createDataFrame(NEW_GUESTS, "customer_id bigint, customer_name string, email string")
    store = job_store(spark, "append_guest_rows", source_dir)
    append_rows(store, "guests", conform(batch, schema_of("guests")))
    return store.read("guests")


STAFF_DEFAULTS = {"salary": Decimal("50000.00")}


def apply_column_defaults(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append roster rows sent without salary and bonus; salary takes its default.

    The batch is every roster row with both columns omitted. Bonus has no
    default and becomes NULL.
    """
    roster = read_table(spark, source_dir, "staff_roster")
    batch = roster.drop("salary", "bonus")
    filled = apply_defaults(batch, schema_of("staff_roster"), STAFF_DEFAULTS)
    new_rows = append_rows(job_store(spark, "apply_column_defaults", source_dir), "staff_roster", filled)
    return new_rows.select("employee_id", "salary", "bonus")


# ------------------------------------------------------------------ schema changes

def add_guest_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add loyalty_tier and loyalty_points to guests; existing rows hold NULL."""
    guests = add_columns(read_table(spark, source_dir, "guests"), {"loyalty_tier": "string", "loyalty_points": "int"})
    return _rewrite(spark, "add_guest_columns", source_dir, "guests", guests)


def drop_guest_column(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove the phone column from guests."""
    guests = drop_column(read_table(spark, source_dir, "guests"), "phone")
    return _rewrite(spark, "drop_guest_column", source_dir, "guests", guests)


def balance_to_integer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store account balances as integers, dropping the fraction toward zero."""
    accounts = change_column_type(read_table(spark, source_dir, "bank_accounts"), "balance", "int")
    out = _rewrite(spark, "balance_to_integer", source_dir, "bank_accounts", accounts)
    return out.select("account_id", "balance")


def _rewrite(spark: SparkSession, job: str, source_dir: str, name: str, df: DataFrame) -> DataFrame:
    store = job_store(spark, job, source_dir)
    commit = store.begin()
    path = commit.write(name, df)
    commit.publish()
    return spark.read.parquet(path)


# ------------------------------------------------------------------ identity

IDENTITY_STATE_SCHEMA = "table_name string, column_name string, last_issued bigint"


def number_rows(
    store: TableStore,
    table: str,
    df: DataFrame,
    order_by: list[str],
    column: str,
    seed: int,
    continue_sequence: bool,
) -> DataFrame:
    """Give ``df`` consecutive identity values and publish them with the last id.

    With ``continue_sequence`` the numbering resumes after the last id the store
    recorded for ``table.column``; otherwise a new sequence starts at ``seed``.
    """
    spark = df.sparkSession
    last = None
    if continue_sequence and store.has("identity_state"):
        row = (
            store.read("identity_state")
            .where((F.col("table_name") == table) & (F.col("column_name") == column))
            .agg(F.max("last_issued"))
            .first()
        )
        last = row[0]
    numbered, last_issued = assign_identity(df, order_by, column, seed=seed, last_issued=last)
    state = spark.createDataFrame([(table, column, last_issued)], IDENTITY_STATE_SCHEMA)
    commit = store.begin()
    path = commit.write(table, numbered)
    commit.write("identity_state", state)
    commit.publish()
    return spark.read.parquet(path)


def number_guests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add guest_no 1, 2, 3, .. in customer_id order and keep the last number."""
    guests = read_table(spark, source_dir, "guests")
    store = job_store(spark, "number_guests", source_dir)
    out = number_rows(store, "guests", guests, ["customer_id"], "guest_no", 1, continue_sequence=False)
    return out.select("customer_id", "guest_no")


def assign_account_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number every account as a new one from 20251 in account-number order."""
    batch = read_table(spark, source_dir, "bank_accounts")
    store = job_store(spark, "assign_account_ids", source_dir)
    out = number_rows(
        store, "new_accounts", batch, ["account_number", "account_id"], "new_account_id", 20251,
        continue_sequence=False,
    )
    return out.select("account_number", "new_account_id")


# ------------------------------------------------------------------ constraints

RULES_SCHEMA = "table_name string, rule_name string, rule string"


def add_check_rule(
    store: TableStore, table: str, df: DataFrame, rule_name: str, rule_sql: str
) -> DataFrame:
    """``ALTER TABLE .. ADD CONSTRAINT .. CHECK``: refused while rows break it.

    Returns the breaking rows. Only when there are none is the rule appended to
    the table's stored rules.
    """
    breaking = check_breaches(df, F.expr(rule_sql))
    if breaking.isEmpty():
        spark = df.sparkSession
        new_rule = spark.createDataFrame([(table, rule_name, rule_sql)], RULES_SCHEMA)
        rules = store.read("table_rules").unionByName(new_rule) if store.has("table_rules") else new_rule
        commit = store.begin()
        commit.write("table_rules", rules)
        commit.publish()
    return breaking


def add_salary_cap_constraint(spark: SparkSession, source_dir: str) -> DataFrame:
    """Try to add ``salary <= 60000.00`` to the roster; list the rows that break it."""
    roster = read_table(spark, source_dir, "staff_roster")
    store = job_store(spark, "add_salary_cap_constraint", source_dir)
    breaking = add_check_rule(store, "staff_roster", roster, "salary_cap", "salary <= 60000.00")
    return breaking.select("employee_id", "salary")


# ------------------------------------------------------------------ reference SQL

SET_ROOM_STATUS_SQL = """
    SELECT room_id, room_type, price_per_night,
           CASE WHEN rtrim(lower(room_type)) = 'family room' THEN 'Maintenance' ELSE room_status END AS room_status
    FROM rooms
"""

DEBIT_ACCOUNTS_ABOVE_SQL = """
    SELECT account_id, customer_id, account_number, holder_name,
           CASE WHEN balance > 5000.00 THEN CAST(balance - 50.00 AS DECIMAL(10,2)) ELSE balance END AS balance,
           account_type
    FROM bank_accounts
"""

OCCUPY_ROOMS_OF_GUEST_SQL = """
    SELECT room_id, room_type, price_per_night,
           CASE WHEN room_id IN (SELECT room_id FROM bookings WHERE customer_id = 20001 AND room_id IS NOT NULL)
                THEN 'Occupied' ELSE room_status END AS room_status
    FROM rooms
"""

VALIDATE_BALANCE_UPDATES_SQL = """
    SELECT account_id,
           CASE WHEN balance - 1000.00 <= 0 THEN balance ELSE CAST(balance - 1000.00 AS DECIMAL(10,2)) END AS balance,
           coalesce(balance - 1000.00 <= 0, false) AS refused,
           CASE WHEN balance - 1000.00 <= 0 THEN 'non-positive balance' END AS reason
    FROM bank_accounts
"""

DELETE_BOOKINGS_WHERE_SQL = """
    SELECT * FROM bookings WHERE NOT coalesce(check_out_date < check_in_date, false)
"""

CLEAR_TRANSFER_REQUESTS_SQL = """
    SELECT 'transfer_requests' AS table_name, count(*) AS rows_deleted, CAST(0 AS BIGINT) AS rows_left
    FROM transfer_requests
"""

APPEND_GUEST_ROWS_SQL = """
    SELECT * FROM guests
    UNION ALL SELECT 9000000000001, 'Test Guest One', 'one@guest.test', NULL, NULL, NULL, NULL, NULL
    UNION ALL SELECT 9000000000002, 'Test Guest Two', NULL, NULL, NULL, NULL, NULL, NULL
"""

APPLY_COLUMN_DEFAULTS_SQL = """
    SELECT employee_id, CAST(50000.00 AS DECIMAL(10,2)) AS salary, CAST(NULL AS DECIMAL(10,2)) AS bonus
    FROM staff_roster
"""

ADD_GUEST_COLUMNS_SQL = """
    SELECT *, CAST(NULL AS VARCHAR) AS loyalty_tier, CAST(NULL AS INTEGER) AS loyalty_points FROM guests
"""

DROP_GUEST_COLUMN_SQL = "SELECT * EXCLUDE (phone) FROM guests"

BALANCE_TO_INTEGER_SQL = """
    SELECT account_id, CAST(trunc(balance) AS INTEGER) AS balance FROM bank_accounts
"""

NUMBER_GUESTS_SQL = """
    SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS guest_no FROM guests
"""

ASSIGN_ACCOUNT_IDS_SQL = """
    SELECT account_number, 20250 + row_number() OVER (ORDER BY account_number, account_id) AS new_account_id
    FROM bank_accounts
"""

ADD_SALARY_CAP_CONSTRAINT_SQL = """
    SELECT employee_id, salary FROM staff_roster WHERE salary > 60000.00
"""
