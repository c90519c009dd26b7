"""Money events applied in order, when whether one goes through depends on those before it.

An account's history is cut into slices, so a busy account is spread over many
tasks. A task decides the events of its slices from the balance that earlier
slices leave and from the transfers that other accounts are believed to send. Its
decisions may change both, so slices whose input changed are decided again. An
event depends on earlier events only: once nothing changes, every decision is the
one that a replay of single events makes.

A round hands on only what it changed: the transfers decided otherwise than
believed, and the sums of accounts that lie in several slices. So it costs
little more than the slices it decides.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowsmith.session import checkpoint_root

log = logging.getLogger(__name__)

NEVER = np.iinfo(np.int64).max
ALWAYS = np.iinfo(np.int64).min
ORDER = ["account_id", "at", "kind", "event_id", "credit"]
KEY = ["account_id", "slice"]
RESULT = "account_id long, slice int, kind int, event_id long, credit boolean, flipped boolean, accepted boolean, moved long, balance long"


def decide(opening: np.ndarray, owner: np.ndarray, change: np.ndarray, needs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows of several accounts go through, and the balance after each.

    Rows are in order, ``owner`` numbers their accounts from 0 and ``opening`` holds
    the accounts' balances before them. A row goes through, and changes the balance
    by ``change``, if the balance before it is at least ``needs``. All rows are
    decided at once from running sums over the last guess; accounts with a wrong
    guess are decided again.
    """
    accepted = opening[owner] >= needs
    before = np.empty(len(owner), np.int64)
    rows = np.arange(len(owner))
    while len(rows):
        of = owner[rows]
        moved = np.where(accepted[rows], change[rows], 0)
        running = np.cumsum(moved) - moved
        first = np.flatnonzero(np.diff(of, prepend=-1))
        before[rows] = opening[of] + running - np.repeat(running[first], np.diff(first, append=len(rows)))
        fits = before[rows] >= needs[rows]
        unsettled = np.zeros(len(opening), bool)
        unsettled[of[fits != accepted[rows]]] = True
        accepted[rows] = fits
        rows = rows[unsettled[of]]
    return accepted, before + np.where(accepted, change, 0)


def _decide_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decide sorted rows of slices; the last balance is carried from batch to batch."""
    last, balance = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        column = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in ("account_id", "slice", "start", "change", "needs")}
        new = np.concatenate([[True], (np.diff(column["account_id"]) != 0) | (np.diff(column["slice"]) != 0)])
        opening = column["start"][new]
        if last == (column["account_id"][0], column["slice"][0]):
            opening[0] = balance
        accepted, after = decide(opening, np.cumsum(new) - 1, column["change"], column["needs"])
        last, balance = (column["account_id"][-1], column["slice"][-1]), after[-1]
        kept = [batch.column(name) for name in ("account_id", "slice", "kind", "event_id", "credit")]
        told, believed = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("tells", "believed"))
        moved = np.where(accepted, column["change"], 0)
        yield pa.record_batch([*kept, *map(pa.array, (told & (accepted != believed), accepted, moved, after))], names=[c.split()[0] for c in RESULT.split(", ")])


def _legs(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row for each account an event touches, numbered by slices of the sorted whole."""
    opening = accounts.where("cents IS NOT NULL")
    payers = opening.select(F.col("account_id").alias("from_id"), F.col("cents").alias("paying"))
    to_itself = F.coalesce(F.col("from_id") == F.col("to_id"), F.lit(False))
    amount = F.when(to_itself, 0).otherwise(F.coalesce("cents", F.lit(0)))
    sides = F.array(
        F.struct(F.col("from_id").alias("account_id"), (-amount).alias("change"), F.lit(False).alias("credit")),
        F.struct(F.col("to_id").alias("account_id"), amount.alias("change"), F.lit(True).alias("credit")),
    )
    guess = F.col("from_id").isNull() | F.coalesce(F.col("paying") >= F.col("needs"), F.lit(False))
    linked = F.col("from_id").isNotNull() & F.col("to_id").isNotNull()
    legs = events.join(payers, "from_id", "left").select(
        "at", "kind", "event_id", "needs", guess.alias("guess"), linked.alias("linked"), F.inline(sides)
    )
    known = legs.join(opening.select("account_id", F.col("cents").alias("opening")), "account_id")
    return known.repartitionByRange(*ORDER).withColumn("slice", F.spark_partition_id())


def place(rows: DataFrame) -> DataFrame:
    """``rows`` in order, each account's slice whole in one task, the accounts of a slice dealt over all tasks."""
    # Partitioned by a hash, which no input satisfies, so that the exchange always stays.
    return rows.repartition(F.xxhash64(*KEY)).sortWithinPartitions(*KEY, *ORDER[1:])


def _latest(rounds: DataFrame, keys: list[str], value: str) -> DataFrame:
    return rounds.groupBy(*keys).agg(F.max_by(value, "round").alias("latest"))


def settle(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Decide every event as if they were applied one at a time.

    ``events`` has ``at``, ``kind`` and ``event_id`` (their order, and together
    their key), ``from_id`` and ``to_id`` (accounts, either may be null), ``cents``
    (the amount) and ``needs``: the least balance of the payer, in cents,
    that lets the event through, null if nothing does. Events without a payer always
    go through. ``accounts`` has ``account_id`` and ``cents``, the opening balance;
    accounts that are missing or have a null balance pay nothing and get no rows.

    Returns a row for each event and account: ``account_id``, ``kind``,
    ``event_id``, ``credit`` (false for the payer), ``accepted``, ``moved`` and
    ``balance``, the account's balance right after the event.
    """
    spark = events.sparkSession
    work = f"{checkpoint_root(spark)}/rowsmith-work/settled-{uuid.uuid4().hex}"

    def written(df: DataFrame, name: str, number: int) -> DataFrame:
        df.write.parquet(f"{work}/{name}/round={number}")
        return spark.read.schema(df.schema).parquet(f"{work}/{name}/round={number}")

    def all_rounds(name: str, schema: str) -> DataFrame:
        return spark.read.schema(f"{schema}, round int").parquet(f"{work}/{name}")

    _legs(events, accounts).write.parquet(f"{work}/legs")
    legs = spark.read.parquet(f"{work}/legs")
    # Few accounts lie in several slices: each end of a slice cuts one at most.
    sums = legs.groupBy(*KEY).agg(F.sum(F.when(F.col("guess"), F.col("change")).otherwise(0)).alias("total"))
    slices = F.count("*").over(Window.partitionBy("account_id"))
    written(sums.withColumn("slices", slices).where("slices > 1").drop("slices"), "totals", 0)
    due, believed = legs, F.col("guess")
    for number in count(1):
        totals = _latest(all_rounds("totals", "account_id long, slice int, total long"), KEY, "total")
        earlier = Window.partitionBy("account_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
        carried = totals.select(*KEY, F.sum("latest").over(earlier).alias("carried"))
        if number > 1:
            flips = _latest(all_rounds("flips", "kind int, event_id long, accepted boolean"), ["kind", "event_id"], "accepted")
            due, believed = due.join(flips, ["kind", "event_id"], "left"), F.coalesce("latest", "guess")
        # What a payer decides holds for the receiver; events without a payer go through.
        inputs = due.join(carried, KEY, "left").select(
            *ORDER, "slice", (F.col("linked") & ~F.col("credit")).alias("tells"), believed.alias("believed"),
            (F.col("opening") + F.coalesce("carried", F.lit(0))).alias("start"), "change",
            F.when(~F.col("credit"), F.coalesce("needs", F.lit(NEVER))).when(~F.col("linked") | believed, ALWAYS).otherwise(NEVER).alias("needs"),
        )
        decided = written(place(inputs).mapInArrow(_decide_slices, RESULT), "results", number)
        flipped = written(decided.where("flipped").select("kind", "event_id", "accepted"), "flips", number)
        sums = decided.join(totals, KEY).groupBy(*KEY, "latest").agg(F.sum("moved").alias("total")).where("total <> latest")
        changed = written(sums.drop("latest"), "totals", number)
        after = totals.join(changed.groupBy("account_id").agg(F.min("slice").alias("from_slice")), "account_id").where("slice > from_slice")
        told = legs.where("linked AND credit").join(flipped, ["kind", "event_id"], "left_semi")
        waiting = written(after.select(*KEY).unionByName(told.select(*KEY)).distinct(), "due", number)
        if waiting.isEmpty():
            log.info("events settled after %d rounds", number)
            break
        due = legs.join(waiting, KEY, "left_semi")
    again = all_rounds("due", "account_id long, slice int").groupBy(*KEY).agg((F.max("round") + 1).alias("last"))
    results = all_rounds("results", RESULT).join(again, KEY, "left").where(F.col("round") == F.coalesce("last", F.lit(1)))
    return results.select("account_id", "kind", "event_id", "credit", "accepted", "moved", "balance")
