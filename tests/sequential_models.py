"""Plain-Python, one-row-at-a-time models of the order-dependent ledger jobs.

They state the rules as directly as possible and serve as the reference the
distributed implementations are compared with.
"""

from __future__ import annotations

from decimal import Decimal

import duckdb


def replay_withdrawals(con: duckdb.DuckDBPyConnection, floor: Decimal = Decimal("5000.00")) -> dict:
    balances = {a: b for a, b in con.execute("SELECT account_id, balance FROM bank_accounts").fetchall()}
    rows = con.execute(
        """
        WITH d AS (SELECT DISTINCT * FROM ledger_entries),
        l AS (SELECT * FROM d WHERE transaction_id IN
              (SELECT transaction_id FROM d GROUP BY transaction_id HAVING count(*) = 1))
        SELECT transaction_id, account_id, amount FROM l
        WHERE rtrim(lower(transaction_type)) = 'withdrawal'
        ORDER BY recorded_at, transaction_id
        """
    ).fetchall()
    out = {}
    for tid, acct, amount in rows:
        if acct not in balances:
            out[tid] = (False, None)
            continue
        bal = balances[acct]
        ok = bal is not None and amount is not None and amount > 0 and bal - amount >= floor
        if ok:
            bal = bal - amount
            balances[acct] = bal
        out[tid] = (ok, bal)
    return out


def replay_transfers(con: duckdb.DuckDBPyConnection) -> dict:
    balances = {a: b for a, b in con.execute("SELECT account_id, balance FROM bank_accounts").fetchall()}
    rows = con.execute(
        """
        SELECT request_id, any_value(from_account_id), any_value(to_account_id), any_value(amount),
               any_value(requested_at) AS req_at
        FROM transfer_requests GROUP BY request_id ORDER BY req_at, request_id
        """
    ).fetchall()
    out = {}
    for rid, src, dst, amount in [(r[0], r[1], r[2], r[3]) for r in rows]:
        ok = (
            amount is not None and amount > 0 and src in balances and dst in balances
            and balances[src] is not None and balances[src] > amount
        )
        if ok and src != dst:
            balances[src] = balances[src] - amount
            if balances[dst] is not None:
                balances[dst] = balances[dst] + amount
        out[rid] = (ok, balances.get(src) if src in balances else None)
    return out


def replay_days(con: duckdb.DuckDBPyConnection, floor: Decimal = Decimal("5000.00")) -> dict:
    """Closing balance, accepted and refused events per account and day, one event at a time."""
    balances = {a: b for a, b in con.execute("SELECT account_id, balance FROM bank_accounts").fetchall()}
    rows = con.execute(
        """
        WITH d AS (SELECT DISTINCT * FROM ledger_entries),
        l AS (SELECT *, rtrim(lower(transaction_type)) AS t FROM d WHERE transaction_id IN
              (SELECT transaction_id FROM d GROUP BY transaction_id HAVING count(*) = 1)),
        r AS (SELECT DISTINCT ON (request_id) * FROM transfer_requests)
        SELECT recorded_at AS ts, 0 AS kind, transaction_id AS id, CASE WHEN t = 'withdrawal' THEN account_id END AS payer,
               CASE WHEN t = 'deposit' THEN account_id END AS payee, amount
        FROM l WHERE t IN ('deposit', 'withdrawal')
        UNION ALL SELECT requested_at, 1, request_id, from_account_id, to_account_id, amount FROM r
        ORDER BY ts, kind, id
        """
    ).fetchall()
    out = {}
    for ts, kind, _, payer, payee, amount in rows:
        named = {a for a in (payer, payee) if a in balances}
        needed = named if kind == 0 else {payer, payee}
        ok = amount is not None and amount > 0 and needed == named and bool(named)
        if ok and payer is not None:
            held = balances[payer]
            ok = held is not None and (held > amount if kind else held - amount >= floor)
        if ok and payer != payee:
            for account, change in ((payer, -amount), (payee, amount)):
                if account is not None and balances[account] is not None:
                    balances[account] += change
        for account in named:
            _, accepted, refused = out.get((account, ts.date()), (None, 0, 0))
            out[account, ts.date()] = (balances[account], accepted + ok, refused + (not ok))
    return out
