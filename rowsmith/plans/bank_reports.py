"""Read-only bank reports: interest and ledger statements."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.money import round_money
from rowsmith.functions.text import text_key
from rowsmith.operators.dedupe import conflicting_keys
from rowsmith.plans.common import CLEAN_LEDGER_SQL, clean_ledger
from rowsmith.sources.tables import read_table

INTEREST_RATE = Decimal("0.05")

ACCOUNT_INTEREST_SQL = """
    WITH ids AS (SELECT account_id FROM bank_accounts UNION SELECT account_id FROM ledger_entries)
    SELECT ids.account_id, CAST(round(a.balance * 0.05, 2) AS DECIMAL(10,2)) AS interest
    FROM ids LEFT JOIN bank_accounts a ON a.account_id = ids.account_id
"""


def interest_on(accounts: DataFrame, ids: DataFrame, rate: Decimal = INTEREST_RATE) -> DataFrame:
    """Interest for each id: balance times ``rate``, rounded half away from zero.

    NULL for an id without an account or with a NULL balance.
    """
    interest = round_money(F.col("balance") * F.lit(rate), 10)
    return ids.join(accounts.select("account_id", "balance"), "account_id", "left").select(
        "account_id", interest.alias("interest")
    )


def account_interest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five percent interest for every account id in the accounts or the ledger.

    Ledger ids are reduced to distinct values map-side before the union, so the
    ledger contributes one row per account, not one per entry.
    """
    accounts = read_table(spark, source_dir, "bank_accounts")
    ledger_ids = read_table(spark, source_dir, "ledger_entries").select("account_id").distinct()
    ids = accounts.select("account_id").unionByName(ledger_ids).distinct()
    return interest_on(accounts, ids)


LEDGER_ENTRIES_PER_TYPE_SQL = f"""
    WITH l AS ({CLEAN_LEDGER_SQL})
    SELECT transaction_type, count(transaction_type) AS entry_count FROM l GROUP BY transaction_type
"""


def ledger_entries_per_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entries per stored transaction type; the NULL group counts 0."""
    return clean_ledger(spark, source_dir).groupBy("transaction_type").agg(
        F.count("transaction_type").alias("entry_count")
    )


LEDGER_STATEMENT_SQL = f"""
    WITH l AS ({CLEAN_LEDGER_SQL})
    SELECT transaction_id, account_id, transaction_type, amount, transaction_date FROM l
    WHERE transaction_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
      AND rtrim(lower(transaction_type)) IN ('deposit', 'withdrawal', 'fee')
      AND amount > 100.00
"""


def ledger_statement_for(
    ledger: DataFrame,
    start: dt.date,
    end: dt.date,
    types: Sequence[str],
    min_amount: Decimal,
) -> DataFrame:
    """Entries in [start, end] of the given types (any case) above ``min_amount``.

    Re-sent copies count once, and ids re-sent with other values are left out. The
    filters run first, in the scan; whether an id has other values is then looked
    up for the entries found only.
    """
    keys = [t.lower().rstrip(" ") for t in types]
    found = ledger.where(
        F.col("transaction_date").between(F.lit(start), F.lit(end))
        & text_key("transaction_type").isin(keys)
        & (F.col("amount") > F.lit(min_amount))
    ).distinct()
    candidates = ledger.join(found.select("transaction_id"), "transaction_id", "left_semi")
    return found.join(conflicting_keys(candidates, "transaction_id"), "transaction_id", "left_anti").select(
        "transaction_id", "account_id", "transaction_type", "amount", "transaction_date"
    )


def ledger_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deposits, withdrawals and fees above 100.00 from January to March 2025."""
    return ledger_statement_for(
        read_table(spark, source_dir, "ledger_entries"),
        dt.date(2025, 1, 1),
        dt.date(2025, 3, 31),
        ["Deposit", "Withdrawal", "Fee"],
        Decimal("100.00"),
    )


# ------------------------------------------------------------------ SQL function form

INTEREST_FUNCTION = """
    CREATE OR REPLACE TEMPORARY FUNCTION {name}(acc BIGINT)
    RETURNS DECIMAL(10,2)
    RETURN (SELECT CAST(round(max(balance) * 0.05, 2) AS DECIMAL(10,2)) FROM {accounts} WHERE account_id = acc)
"""


def interest_via_sql_function(spark: SparkSession, source_dir: str) -> DataFrame:
    """Interest per ledger account through a SQL scalar function.

    The function body is a correlated scalar subquery; Catalyst decorrelates it
    into an aggregate joined on the account id, so calling it per row costs one
    join, not one lookup per row.
    """
    read_table(spark, source_dir, "bank_accounts").createOrReplaceTempView("_rowsmith_accounts")
    read_table(spark, source_dir, "ledger_entries").createOrReplaceTempView("_rowsmith_ledger")
    spark.sql(INTEREST_FUNCTION.format(name="rowsmith_interest", accounts="_rowsmith_accounts"))
    return spark.sql(
        "SELECT account_id, rowsmith_interest(account_id) AS interest "
        "FROM (SELECT DISTINCT account_id FROM _rowsmith_ledger)"
    )


INTEREST_VIA_SQL_FUNCTION_SQL = """
    SELECT l.account_id, CAST(round(a.balance * 0.05, 2) AS DECIMAL(10,2)) AS interest
    FROM (SELECT DISTINCT account_id FROM ledger_entries) l
    LEFT JOIN bank_accounts a ON a.account_id = l.account_id
"""
