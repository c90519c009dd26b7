"""Order-dependent posting equals a one-at-a-time replay."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rowsmith.operators.ledger import guarded_withdrawals, transfer_sequence

ACCOUNTS = "account_id long, balance decimal(10,2)"
REQUESTS = "request_id long, from_account_id long, to_account_id long, amount decimal(10,2), requested_at timestamp_ntz"
WITHDRAWALS = "transaction_id long, account_id long, amount decimal(10,2), recorded_at timestamp_ntz"


def at(i: int) -> dt.datetime:
    return dt.datetime(2025, 1, 1) + dt.timedelta(hours=i)


def outcomes(df, key):
    return {r[key]: (r["accepted"], r[df.columns[-1]]) for r in df.collect()}


def test_withdrawal_floor_edges(spark):
    accounts = spark.createDataFrame([(1, Decimal("6000.00")), (2, None)], ACCOUNTS)
    rows = [
        (10, 1, Decimal("2000.00"), at(0)),  # would leave 4000: refused
        (11, 1, Decimal("1000.00"), at(1)),  # lands exactly on 5000: accepted
        (12, 1, Decimal("0.01"), at(2)),     # below the floor now: refused
        (13, 1, None, at(3)),                # no amount: refused
        (14, 2, Decimal("1.00"), at(4)),     # NULL balance: refused
        (15, 3, Decimal("1.00"), at(5)),     # unknown account: refused
    ]
    got = outcomes(guarded_withdrawals(spark.createDataFrame(rows, WITHDRAWALS), accounts), "transaction_id")
    assert got == {
        10: (False, Decimal("6000.00")),
        11: (True, Decimal("5000.00")),
        12: (False, Decimal("5000.00")),
        13: (False, Decimal("5000.00")),
        14: (False, None),
        15: (False, None),
    }


def test_transfer_edges(spark):
    accounts = spark.createDataFrame(
        [(1, Decimal("800.00")), (2, Decimal("100.00")), (3, None), (4, Decimal("50.00"))], ACCOUNTS
    )
    rows = [
        (1, 1, 2, Decimal("800.00"), at(0)),  # whole balance: refused (strictly above)
        (2, 1, 2, Decimal("799.99"), at(1)),  # accepted
        (3, 2, 3, Decimal("10.00"), at(2)),   # receiver balance NULL stays NULL
        (4, 4, 4, Decimal("10.00"), at(3)),   # self-transfer changes nothing
        (5, 2, 9, Decimal("1.00"), at(4)),    # unknown receiver
        (6, 3, 2, Decimal("1.00"), at(5)),    # sender balance NULL
        (7, 2, None, Decimal("1.00"), at(6)), # no receiver
        (8, 2, 1, Decimal("-5.00"), at(7)),   # non-positive amount
    ]
    got = outcomes(transfer_sequence(spark.createDataFrame(rows, REQUESTS), accounts), "request_id")
    assert got == {
        1: (False, Decimal("800.00")),
        2: (True, Decimal("0.01")),
        3: (True, Decimal("889.99")),
        4: (True, Decimal("50.00")),
        5: (False, Decimal("889.99")),
        6: (False, None),
        7: (False, Decimal("889.99")),
        8: (False, Decimal("889.99")),
    }


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    balances=st.lists(st.integers(min_value=0, max_value=500), min_size=3, max_size=3),
    moves=st.lists(
        st.tuples(st.integers(0, 2), st.integers(0, 2), st.integers(1, 300)), min_size=1, max_size=12
    ),
)
def test_transfers_equal_python_model_and_conserve_money(spark, balances, moves):
    accounts = spark.createDataFrame([(i, Decimal(b)) for i, b in enumerate(balances)], ACCOUNTS)
    rows = [(k, s, d, Decimal(a), at(k)) for k, (s, d, a) in enumerate(moves)]
    got = outcomes(transfer_sequence(spark.createDataFrame(rows, REQUESTS), accounts), "request_id")
    model = {i: Decimal(b) for i, b in enumerate(balances)}
    expected = {}
    for k, s, d, a, _ in rows:
        ok = model[s] > a
        if ok and s != d:
            model[s] -= a
            model[d] += a
        expected[k] = (ok, model[s])
    assert got == expected
    assert sum(model.values()) == sum(Decimal(b) for b in balances)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    start=st.integers(min_value=4000, max_value=9000),
    amounts=st.lists(st.one_of(st.none(), st.integers(min_value=-50, max_value=900)), min_size=40, max_size=120),
)
def test_withdrawals_split_over_many_partitions_equal_python_model(spark, start, amounts):
    # One busy account spread over many range partitions, next to a quiet one.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        accounts = spark.createDataFrame([(1, Decimal(start)), (2, Decimal(6000))], ACCOUNTS)
        rows = [(k, 1, None if a is None else Decimal(a), at(k)) for k, a in enumerate(amounts)]
        rows.append((10_000, 2, Decimal("500.00"), at(0)))
        got = outcomes(guarded_withdrawals(spark.createDataFrame(rows, WITHDRAWALS), accounts), "transaction_id")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    balance, expected = Decimal(start), {}
    for k, _, a, _ in rows[:-1]:
        ok = a is not None and a > 0 and balance - a >= Decimal("5000.00")
        if ok:
            balance -= a
        expected[k] = (ok, balance)
    expected[10_000] = (True, Decimal("5500.00"))
    assert got == expected
