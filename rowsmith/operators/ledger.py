"""Order-dependent ledger posting: guarded withdrawals and ordered transfers.

A guard such as "refuse if the balance would drop below the floor" makes each
outcome depend on every earlier outcome on the same account, so a running sum
is wrong: a refused debit must not count. Money is handled as integer cents
where events are settled, and as exact decimals everywhere else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.operators.settlement import settle


def to_cents(c) -> "F.Column":
    """Exact integer cents of a two-place decimal."""
    return (c * F.lit(100)).cast("bigint")


def from_cents(c) -> "F.Column":
    """Cents back to ``decimal(18,2)``, exactly."""
    return (c.cast("decimal(20,0)") / F.lit(100)).cast("decimal(18,2)")


def in_cents(accounts: DataFrame) -> DataFrame:
    """``account_id`` and the balance as ``cents``."""
    return accounts.select("account_id", to_cents(F.col("balance")).alias("cents"))


def _outcomes(requests: DataFrame, key: str, account: str, settled: DataFrame, balance: str) -> DataFrame:
    """One row per request: whether it was accepted, and the payer's balance after it (NULL if it has none)."""
    paid = settled.where("NOT credit").select(F.col("event_id").alias(key), "accepted", from_cents(F.col("balance")).alias(balance))
    return requests.select(key, account).join(paid, key, "left").withColumn("accepted", F.coalesce("accepted", F.lit(False)))


# ------------------------------------------------------------------ withdrawals

def guarded_withdrawals(withdrawals: DataFrame, accounts: DataFrame, floor: str = "5000.00") -> DataFrame:
    """Post withdrawals one at a time per account, refusing any that break the floor.

    ``withdrawals`` holds transaction_id, account_id, amount and recorded_at, which
    with transaction_id gives the order; ``accounts`` holds account_id and balance.
    A debit that would leave the balance below ``floor`` is refused and changes
    nothing; ending exactly on the floor is accepted. NULL or non-positive amounts,
    unknown accounts and NULL balances are refused. Returns transaction_id,
    account_id, accepted and balance_after (NULL for unknown accounts).
    """
    cents = to_cents(F.col("amount"))
    events = withdrawals.select(
        F.col("recorded_at").alias("at"), F.lit(0).alias("kind"), F.col("transaction_id").alias("event_id"),
        F.col("account_id").alias("from_id"), F.lit(None).cast("bigint").alias("to_id"), cents.alias("cents"),
        F.when(cents > 0, cents + to_cents(F.lit(floor).cast("decimal(18,2)"))).alias("needs"),
    )
    return _outcomes(withdrawals, "transaction_id", "account_id", settle(events, in_cents(accounts)), "balance_after")


def closing_balances(accounts: DataFrame, outcomes: DataFrame, order_by: tuple[str, ...], events: DataFrame) -> DataFrame:
    """Account balances after the last handled withdrawal of each account."""
    last = (
        events.select("transaction_id", *order_by)
        .join(outcomes, "transaction_id")
        .groupBy("account_id")
        .agg(F.max(F.struct(*[F.col(c) for c in order_by], F.col("transaction_id"), F.col("balance_after"))).alias("_l"))
        .select("account_id", F.col("_l.balance_after").alias("_closing"))
    )
    return accounts.join(last, "account_id", "left").withColumn(
        "balance", F.when(F.col("_closing").isNotNull(), F.col("_closing")).otherwise(F.col("balance"))
    ).drop("_closing")


# ------------------------------------------------------------------ transfers

def transfer_sequence(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Outcomes of transfer requests as if executed one at a time in order.

    ``requests``: request_id, from_account_id, to_account_id, amount and
    requested_at (order is requested_at, then request_id). A request is accepted
    when its amount is positive, both accounts exist and the sender's balance
    at that moment is strictly above the amount; the sender then loses and the
    receiver gains the amount. Returns request_id, accepted and sender_balance
    (the sender's balance right after the request; NULL for unknown senders).
    """
    cents = to_cents(F.col("amount"))
    receivers = accounts.select(F.col("account_id").alias("to_account_id"), F.lit(True).alias("_known"))
    events = requests.join(receivers, "to_account_id", "left").select(
        F.col("requested_at").alias("at"), F.lit(1).alias("kind"), F.col("request_id").alias("event_id"),
        F.col("from_account_id").alias("from_id"), F.col("to_account_id").alias("to_id"), cents.alias("cents"),
        F.when((cents > 0) & F.col("_known"), cents + 1).alias("needs"),
    )
    paying = events.where(F.col("from_id").isNotNull())
    outcomes = _outcomes(requests, "request_id", "from_account_id", settle(paying, in_cents(accounts)), "sender_balance")
    return outcomes.drop("from_account_id")


def net_moves(requests: DataFrame, accepted: DataFrame | None = None) -> DataFrame:
    """Net change per account of a set of transfers: account_id, delta (decimal)."""
    moved = requests if accepted is None else requests.join(accepted.where("accepted").select("request_id"), "request_id")
    legs = moved.select(
        F.explode(
            F.array(
                F.struct(F.col("from_account_id").alias("account_id"), (-F.col("amount")).alias("delta")),
                F.struct(F.col("to_account_id").alias("account_id"), F.col("amount").alias("delta")),
            )
        ).alias("leg")
    ).select("leg.*")
    return legs.groupBy("account_id").agg(F.sum("delta").cast("decimal(18,2)").alias("delta"))


def apply_moves(accounts: DataFrame, moves: DataFrame) -> DataFrame:
    """Accounts with each net move added; NULL balances stay NULL."""
    return accounts.join(moves, "account_id", "left").withColumn(
        "balance",
        (F.col("balance").cast("decimal(18,2)") + F.coalesce(F.col("delta"), F.lit(0).cast("decimal(18,2)"))),
    ).drop("delta")
