"""Yearly interest: ledger entries inserted from a query over the balances."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.operators.schema_ops import assign_identity, change_column_type
from rowsmith.plans.bank_jobs import LEDGER_COLUMNS, audit_rows
from rowsmith.plans.bank_reports import INTEREST_RATE
from rowsmith.plans.publishing import job_store
from rowsmith.plans.stored_rules import insert_query
from rowsmith.sources.store import TableStore

# Keys that new entries keep. Stored entries may break them; they stay as they are.
ENTRY_KEYS = [
    ("ledger_entries", "transaction_id", "primary_key", None, None, True),
    ("ledger_entries", "account_id", "foreign_key", "bank_accounts", "account_id", True),
]
KEYS_SCHEMA = "table_name string, column_name string, kind string, parent_table string, parent_column string, added boolean"
POSTED = ["transaction_id", "account_id", "transaction_type", "amount", "transaction_date"]


def post_interest(store: TableStore, day: dt.date, rate: Decimal = INTEREST_RATE) -> DataFrame:
    """Credit interest on every stored balance on ``day``; return the entries of all postings so far.

    Interest is rounded half away from zero and may be zero or negative; accounts
    without a balance get none. Ledger entries, balances and audit rows are published
    together. A day that was posted before is left alone.
    """
    spark = store.spark
    if store.has("interest_days") and not store.read("interest_days").where(F.col("day") == F.lit(day)).isEmpty():
        return store.read("interest_entries")
    if not store.has("table_keys"):
        keys = store.begin()
        keys.write("table_keys", spark.createDataFrame(ENTRY_KEYS, KEYS_SCHEMA))
        keys.publish()
    ledger = store.read("ledger_entries")
    accounts = change_column_type(store.read("bank_accounts"), "balance", "decimal(18,2)")
    interest = F.round(F.col("balance") * F.lit(rate), 2).cast("decimal(18,2)")
    paid = accounts.where("balance IS NOT NULL").select("account_id", interest.alias("amount"), (F.col("balance") + interest).alias("balance_after"))
    numbered, _ = assign_identity(paid, ["account_id"], "transaction_id", last_issued=ledger.agg(F.max("transaction_id")).first()[0] or 0)

    commit = store.begin()
    postings = numbered.withColumns({"transaction_type": F.lit("Interest"), "transaction_date": F.lit(day)})
    postings = spark.read.parquet(commit.append("interest_entries", postings.select(*POSTED, F.col("balance_after").cast("decimal(18,2)"))))
    query = postings.select(*POSTED, F.col("transaction_date").cast("timestamp_ntz"))
    entries = insert_query(commit, "ledger_entries", query, LEDGER_COLUMNS, change_column_type(ledger, "amount", "decimal(18,2)").schema)
    commit.append("ledger_audit", audit_rows(entries))
    after = accounts.join(postings.select("account_id", "balance_after"), "account_id", "left")
    commit.write("bank_accounts", after.withColumn("balance", F.col("balance_after")).select(accounts.columns))
    commit.append("interest_days", spark.createDataFrame([(day,)], "day date"))
    commit.publish()
    return store.read("interest_entries")


def post_yearly_interest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five percent interest at the end of 2025, and again at the end of 2026 on the balances that leaves."""
    store = job_store(spark, "post_yearly_interest", source_dir)
    post_interest(store, dt.date(2025, 12, 31))
    return post_interest(store, dt.date(2026, 12, 31))


# The same entries without their ids, which may be any numbers not taken.
YEARLY_INTEREST_SQL = """
    WITH first AS (
        SELECT account_id, balance::DECIMAL(18,2) AS opening, round(balance * 0.05, 2)::DECIMAL(18,2) AS amount
        FROM bank_accounts WHERE balance IS NOT NULL
    ), second AS (
        SELECT account_id, opening + amount AS opening, round((opening + amount) * 0.05, 2)::DECIMAL(18,2) AS amount FROM first
    )
    SELECT account_id, 'Interest' AS transaction_type, amount, DATE '2025-12-31' AS transaction_date,
           (opening + amount)::DECIMAL(18,2) AS balance_after FROM first
    UNION ALL
    SELECT account_id, 'Interest', amount, DATE '2026-12-31', (opening + amount)::DECIMAL(18,2) FROM second
"""
