"""Bank days posted in bulk equal a replay of single events, also across stops."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from rowsmith.plans import bank_days
from rowsmith.plans.common import clean_ledger, requests_once
from rowsmith.sources.store import TableStore
from tests.conftest import data_root
from tests.oracle import duckdb_over
from tests.sequential_models import replay_days
from tests.stream_inputs import deliver, split_table


def closings(df):
    rows = df.collect()
    found = {(r.account_id, r.day): (r.closing_balance, r.accepted, r.refused) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_a_replay_of_single_events(spark, folder):
    source = os.path.join(data_root(), folder)
    if not os.path.isdir(source):
        pytest.skip(f"no {folder} tables")
    expected = replay_days(duckdb_over(source))
    assert closings(bank_days.replay_bank_days(spark, source)) == expected
    assert sum(accepted for _, accepted, _ in expected.values()) and sum(refused for *_, refused in expected.values())


def test_stopping_and_resuming_gives_the_same_days(spark, sf_small, scratch):
    ledger, requests = clean_ledger(spark, sf_small), requests_once(spark, sf_small)
    store = TableStore(spark, scratch, sf_small)
    for day in (dt.date(2023, 1, 1), dt.date(2025, 3, 1), dt.date(2025, 3, 2)):
        rows = closings(bank_days.replay_days(store, ledger, requests, until=day))
        assert all(closed <= day for _, closed in rows)
    found = closings(bank_days.replay_days(store, ledger, requests))
    assert found == replay_days(duckdb_over(sf_small))
    version = store.last_version()
    assert closings(bank_days.replay_days(store, ledger, requests)) == found
    assert store.last_version() == version
    last = {}
    for account, day in sorted(found):
        last[account] = found[account, day][0]
    stored = {r.account_id: r.balance for r in store.read("bank_accounts").collect()}
    assert {account: stored[account] for account in last} == last


def test_a_day_end_starts_from_the_last_ones_balances(spark, sf_small, scratch):
    landing = f"{scratch}/landing"
    first, second = split_table(sf_small, "ledger_entries", "recorded_at, transaction_id", 2, landing)
    store, requests = TableStore(spark, f"{scratch}/store", sf_small), requests_once(spark, sf_small)
    early = requests.where("requested_at < '2025-06-01'")
    reports = []
    for files, known in (([first], early), ([second], requests), ([], requests)):
        deliver(files, landing)
        rows = bank_days.end_day(store, landing, known).collect()
        reports.append({r.account_id: r for r in rows})
        for r in rows:
            if r.opening_balance is not None:
                assert r.closing_balance == r.opening_balance + r.deposits - r.withdrawals + r.net_transfers + r.interest
    one, two, again = reports
    assert {a: r.closing_balance for a, r in one.items()} == {a: r.opening_balance for a, r in two.items()}
    assert again == two
    assert any(r.withdrawals for r in two.values()) and any(r.net_transfers for r in two.values())
