"""Cleaned views of the raw feeds that several jobs share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowsmith.operators.dedupe import rows_unique_by_key
from rowsmith.sources.tables import read_table

# Reference SQL for a cleaned bookings table: one copy of each row, and no
# booking_id that is carried by two or more different rows.
CLEAN_BOOKINGS_SQL = """
    WITH d AS (SELECT DISTINCT * FROM bookings)
    SELECT * FROM d
    WHERE booking_id IN (SELECT booking_id FROM d GROUP BY booking_id HAVING count(*) = 1)
"""

CLEAN_LEDGER_SQL = """
    WITH d AS (SELECT DISTINCT * FROM ledger_entries)
    SELECT * FROM d
    WHERE transaction_id IN (SELECT transaction_id FROM d GROUP BY transaction_id HAVING count(*) = 1)
"""


def clean_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings, one row per booking_id, without ids re-sent with other values."""
    return rows_unique_by_key(read_table(spark, source_dir, "bookings"), "booking_id")


def clean_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger entries, one row per transaction_id, without conflicting re-sends."""
    return rows_unique_by_key(read_table(spark, source_dir, "ledger_entries"), "transaction_id")


def requests_once(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transfer requests once per request_id (rows equal in request_id are copies)."""
    return read_table(spark, source_dir, "transfer_requests").dropDuplicates(["request_id"])
