"""Events settled in slices equal a replay of single events, and every task gets a share."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowsmith.operators.settlement import place, settle

EVENTS = "at timestamp_ntz, kind int, event_id long, from_id long, to_id long, cents long, needs long"


@pytest.fixture()
def small_tasks(spark):
    """Keeps Spark from merging small partitions, so that few rows make several slices."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_busy_accounts_over_several_slices(spark, small_tasks):
    random = np.random.default_rng(3)
    balances = {1: 500, 2: 300, 3: 0, 4: 900}
    rows = []
    for i in range(400):
        payer, receiver = (int(a) if a else None for a in random.integers(0, 5, 2))
        cents = int(random.integers(1, 400))
        rows.append((dt.datetime(2025, 1, 1) + dt.timedelta(minutes=i // 3), 0, i, payer, receiver, cents, payer and cents + 1))
    expected, held = {}, dict(balances)
    for _, _, i, payer, receiver, cents, needs in rows:
        accepted = payer is None or held[payer] >= needs
        if accepted and payer != receiver:
            for account, change in ((payer, -cents), (receiver, cents)):
                if account:
                    held[account] += change
        for account, credit in ((payer, False), (receiver, True)):
            if account:
                expected[i, credit] = (account, accepted, held[account])
    accounts = spark.createDataFrame(list(balances.items()), "account_id long, cents long")
    found = settle(spark.createDataFrame(rows, EVENTS), accounts).collect()
    assert {(r.event_id, r.credit): (r.account_id, r.accepted, r.balance) for r in found} == expected
    assert len(found) == len(expected)


def test_accounts_of_one_slice_are_dealt_over_all_tasks(spark, small_tasks):
    rows = spark.range(2_000).select(
        (F.col("id") % 200).alias("account_id"), F.lit(0).alias("slice"), F.col("id").alias("at"), F.lit(0).alias("kind"),
        F.col("id").alias("event_id"), F.lit(False).alias("credit"),
    )
    placed = place(rows).withColumn("task", F.spark_partition_id()).collect()
    tasks = {(r.account_id, r.task) for r in placed}
    assert len(tasks) == 200
    assert len({task for _, task in tasks}) == 8
