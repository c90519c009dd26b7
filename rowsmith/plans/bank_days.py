"""The bank's books, day after day: every day opens with the balances the last one left."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.functions.text import text_key
from rowsmith.operators.ledger import from_cents, in_cents, to_cents
from rowsmith.operators.settlement import settle
from rowsmith.plans.bank_jobs import ingest_ledger_files
from rowsmith.plans.bank_reports import INTEREST_RATE
from rowsmith.plans.common import clean_ledger, requests_once
from rowsmith.plans.publishing import job_store
from rowsmith.sources.store import TableStore

FLOOR_CENTS = 500_000


def bank_events(ledger: DataFrame, requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Deposits, withdrawals and transfers in one shape.

    Ledger entries come before transfers of the same moment. ``needs`` is the
    balance, in cents, that the payer must have: enough to keep 5000.00 after a
    withdrawal, more than the amount for a transfer. It is null for deposits and for
    events that can only be refused; ``valid`` tells these apart.
    """
    cents = to_cents(F.col("amount"))
    kind, account = text_key("transaction_type"), F.col("account_id")
    entries = ledger.where(kind.isin("deposit", "withdrawal")).select(
        F.col("recorded_at").alias("at"), F.lit(0).alias("kind"), F.col("transaction_id").alias("event_id"),
        F.when(kind == "withdrawal", account).alias("from_id"), F.when(kind == "deposit", account).alias("to_id"), cents.alias("cents"),
        F.when((kind == "withdrawal") & (cents > 0), cents + FLOOR_CENTS).alias("needs"), F.coalesce(cents > 0, F.lit(False)).alias("valid"),
    )
    sender = accounts.select(F.col("account_id").alias("from_account_id"), F.lit(True).alias("_sends"))
    receiver = accounts.select(F.col("account_id").alias("to_account_id"), F.lit(True).alias("_receives"))
    valid = F.coalesce((cents > 0) & F.col("_sends") & F.col("_receives"), F.lit(False))
    transfers = requests.join(sender, "from_account_id", "left").join(receiver, "to_account_id", "left").select(
        F.col("requested_at").alias("at"), F.lit(1).alias("kind"), F.col("request_id").alias("event_id"),
        F.col("from_account_id").alias("from_id"), F.col("to_account_id").alias("to_id"), cents.alias("cents"),
        F.when(valid, cents + 1).alias("needs"), valid.alias("valid"),
    )
    return entries.unionByName(transfers)


def post_events(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """A row for each event and known account it names: ``accepted`` and ``change``, in cents."""
    decided = settle(events.where("valid"), in_cents(accounts)).where("NOT credit").select("kind", "event_id", "accepted")
    accepted = F.col("valid") & (F.col("from_id").isNull() | F.coalesce("accepted", F.lit(False)))
    paid = F.when(F.col("account_id") == F.col("from_id"), -F.col("cents")).otherwise(F.col("cents"))
    to_itself = F.coalesce(F.col("from_id") == F.col("to_id"), F.lit(False))
    return (
        events.join(decided, ["kind", "event_id"], "left")
        .withColumn("accepted", accepted)
        .withColumn("account_id", F.explode(F.array_distinct(F.array("from_id", "to_id"))))
        .join(accounts.select("account_id"), "account_id", "left_semi")
        .select("account_id", "at", "kind", "event_id", "accepted", F.when(F.col("accepted") & ~to_itself, paid).otherwise(0).alias("change"))
    )


def close_days(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Closing balance and number of accepted and refused events of each account on each day that names it.

    Balances run from one day to the next; unknown balances stay unknown.
    """
    daily = post_events(events, accounts).groupBy("account_id", F.to_date("at").alias("day")).agg(
        F.sum("change").alias("change"), F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("refused")
    )
    so_far = Window.partitionBy("account_id").orderBy("day")  # a row for each day, however busy the account
    return daily.join(in_cents(accounts), "account_id").select(
        "account_id", "day", from_cents(F.col("cents") + F.sum("change").over(so_far)).alias("closing_balance"), "accepted", "refused"
    )


def replay_days(store: TableStore, ledger: DataFrame, requests: DataFrame, until: dt.date | None = None) -> DataFrame:
    """Post every day up to ``until`` that the store has not closed yet; return all closing balances.

    The first day opens with the stored accounts, every other with the balances the
    one before left. The days' closings, the accounts' new balances and the last day
    closed are published together, so a stopped run leaves nothing behind and a
    repeated one changes nothing. What arrives for a closed day is not posted.
    """
    accounts = store.read("bank_accounts")
    events = bank_events(ledger, requests, accounts)
    if store.has("closed_days"):
        events = events.where(F.to_date("at") > F.lit(store.read("closed_days").agg(F.max("day")).first()[0]))
    if until is not None:
        events = events.where(F.to_date("at") <= F.lit(until))
    commit = store.begin()
    events = store.spark.read.parquet(commit.write("bank_day_events", events))
    last_day = events.agg(F.to_date(F.max("at"))).first()[0]
    if last_day is not None:
        closings = store.spark.read.parquet(commit.append("bank_day_closings", close_days(events, accounts)))
        latest = closings.groupBy("account_id").agg(F.max_by("closing_balance", "day").alias("closing"))
        balance = F.coalesce("closing", F.col("balance").cast("decimal(18,2)"))
        commit.write("bank_accounts", accounts.join(latest, "account_id", "left").withColumn("balance", balance).drop("closing"))
        commit.append("closed_days", store.spark.createDataFrame([(last_day,)], "day date"))
        commit.publish()
    elif not store.has("bank_day_closings"):
        return close_days(events, accounts)
    return store.read("bank_day_closings")


def replay_bank_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closing balances of every account and day, deposits, withdrawals and transfers posted in order."""
    store = job_store(spark, "replay_bank_days", source_dir)
    return replay_days(store, clean_ledger(spark, source_dir), requests_once(spark, source_dir))


# ------------------------------------------------------------------ one day's end

def end_day(store: TableStore, folder: str, requests: DataFrame, interest_rate: Decimal = INTEREST_RATE) -> DataFrame:
    """Ingest the ledger files that are new, post what was not posted yet, and credit interest.

    Everything is posted on the balances that the last day's end left in the store.
    New balances, posted events and the report are published together. Without new
    events nothing changes and the last report is returned. The report has, for
    each account, the opening balance, what moved it, and the closing balance.
    """
    accounts = store.read("bank_accounts")
    ingest_ledger_files(store.spark, folder, accounts, store)
    events = bank_events(store.read("ledger_entries"), requests, accounts)
    if store.has("posted_events"):
        events = events.join(store.read("posted_events"), ["kind", "event_id"], "left_anti")
    commit = store.begin()
    events = store.spark.read.parquet(commit.write("day_events", events))
    if store.has("day_end_report") and events.isEmpty():
        return store.read("day_end_report")
    posted = store.spark.read.parquet(commit.write("day_moves", post_events(events, accounts)))
    commit.append("posted_events", events.select("kind", "event_id"))

    def total(which: Column) -> Column:
        return F.sum(F.when(which, F.col("change")).otherwise(0))

    entry, paid_in = F.col("kind") == 0, F.col("change") > 0
    moves = posted.groupBy("account_id").agg(
        total(entry & paid_in).alias("deposits"), (-total(entry & ~paid_in)).alias("withdrawals"), total(~entry).alias("net_transfers")
    )
    parts = ["deposits", "withdrawals", "net_transfers"]
    balance = F.col("opening_balance") + F.col("deposits") - F.col("withdrawals") + F.col("net_transfers")
    report = (
        accounts.select("account_id", F.col("balance").cast("decimal(18,2)").alias("opening_balance"))
        .join(moves, "account_id", "left")
        .withColumns({part: from_cents(F.coalesce(part, F.lit(0))) for part in parts})
        .withColumn("interest", F.round(balance * F.lit(interest_rate), 2).cast("decimal(18,2)"))
        .withColumn("closing_balance", (balance + F.col("interest")).cast("decimal(18,2)"))
    )
    report = store.spark.read.parquet(commit.write("day_end_report", report))
    closing = report.select("account_id", "closing_balance")
    commit.write("bank_accounts", accounts.join(closing, "account_id").withColumn("balance", F.col("closing_balance")).drop("closing_balance"))
    commit.publish()
    return report


def bank_day_end(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bank day end over the ledger files and transfer requests of ``source_dir``."""
    return end_day(job_store(spark, "bank_day_end", source_dir), source_dir, requests_once(spark, source_dir))
