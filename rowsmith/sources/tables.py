"""Declared schemas of the hotel, staff and bank tables and their readers.

Raw feeds are read with the declared schema rather than an inferred one, so a
job fails fast when a feed changes shape and no footer sampling is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Declared schemas as DDL. Money is decimal(10,2), stamps are timestamp_ntz.
SCHEMAS: dict[str, str] = {
    "hotel_services": "service_id int, service_name string, price decimal(10,2)",
    "rooms": "room_id bigint, room_type string, price_per_night decimal(10,2), room_status string",
    "guests": (
        "customer_id bigint, customer_name string, email string, phone string, street string, "
        "city string, customer_state string, zip_code string"
    ),
    "bookings": (
        "booking_id bigint, customer_id bigint, room_id bigint, check_in_date date, "
        "check_out_date date, total_amount decimal(10,2)"
    ),
    "booking_changes": (
        "change_seq bigint, txn_id bigint, op string, savepoint_name string, booking_id bigint, "
        "customer_id bigint, room_id bigint, check_in_date date, check_out_date date, "
        "total_amount decimal(10,2), changed_at timestamp_ntz"
    ),
    "payments": (
        "payment_id bigint, booking_id bigint, payment_date date, amount decimal(10,2), "
        "payment_method string"
    ),
    "booking_services": "service_id int, booking_id bigint, quantity int, total_price decimal(10,2)",
    "staff_roster": (
        "employee_id bigint, emp_name string, position string, department string, "
        "manager_id bigint, hire_date string, salary decimal(10,2), bonus decimal(10,2)"
    ),
    "bank_accounts": (
        "account_id bigint, customer_id bigint, account_number bigint, holder_name string, "
        "balance decimal(10,2), account_type string"
    ),
    "ledger_entries": (
        "transaction_id bigint, account_id bigint, transaction_type string, amount decimal(10,2), "
        "transaction_date date, recorded_at timestamp_ntz"
    ),
    "transfer_requests": (
        "request_id bigint, from_account_id bigint, to_account_id bigint, amount decimal(10,2), "
        "requested_at timestamp_ntz"
    ),
    "permission_changes": (
        "change_seq bigint, principal string, verb string, action string, object_name string, "
        "role_name string, changed_at timestamp_ntz"
    ),
}

HOTEL_TABLES = (
    "hotel_services",
    "rooms",
    "guests",
    "bookings",
    "booking_changes",
    "payments",
    "booking_services",
)
STAFF_TABLES = ("staff_roster",)
BANK_TABLES = ("bank_accounts", "ledger_entries", "transfer_requests", "permission_changes")
ALL_TABLES = HOTEL_TABLES + STAFF_TABLES + BANK_TABLES

# Primary keys of the keyed tables. booking_services has no key.
PRIMARY_KEYS: dict[str, str] = {
    "hotel_services": "service_id",
    "rooms": "room_id",
    "guests": "customer_id",
    "bookings": "booking_id",
    "booking_changes": "change_seq",
    "payments": "payment_id",
    "staff_roster": "employee_id",
    "bank_accounts": "account_id",
    "ledger_entries": "transaction_id",
    "transfer_requests": "request_id",
    "permission_changes": "change_seq",
}


def schema_of(name: str) -> StructType:
    """The declared schema of a table as a ``StructType``."""
    return StructType.fromDDL(SCHEMAS[name])


def table_path(source_dir: str, name: str) -> str:
    """Location of a raw table file in a source folder."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``source_dir`` with its declared schema.

    Tables outside the declared set are read with the schema stored in the file.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(schema_of(name))
    return reader.parquet(table_path(source_dir, name))

# Declared maximum lengths, in characters, of the text columns.
LENGTH_LIMITS: dict[str, dict[str, int]] = {
    "guests": {
        "customer_name": 80,
        "email": 80,
        "phone": 50,
        "street": 100,
        "city": 50,
        "customer_state": 50,
        "zip_code": 10,
    },
    "rooms": {"room_type": 70, "room_status": 20},
    "payments": {"payment_method": 40},
    "hotel_services": {"service_name": 70},
    "staff_roster": {"emp_name": 70, "position": 40},
    "bank_accounts": {"holder_name": 80, "account_type": 30},
    "ledger_entries": {"transaction_type": 30},
}

# Declared references: (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("bookings", "customer_id", "guests", "customer_id"),
    ("bookings", "room_id", "rooms", "room_id"),
    ("payments", "booking_id", "bookings", "booking_id"),
    ("booking_services", "booking_id", "bookings", "booking_id"),
    ("booking_services", "service_id", "hotel_services", "service_id"),
    ("staff_roster", "manager_id", "staff_roster", "employee_id"),
    ("ledger_entries", "account_id", "bank_accounts", "account_id"),
    ("transfer_requests", "from_account_id", "bank_accounts", "account_id"),
    ("transfer_requests", "to_account_id", "bank_accounts", "account_id"),
)
