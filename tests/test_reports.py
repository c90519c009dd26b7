"""Reports and table jobs against reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import os

import pytest

from rowsmith.plans import (
    hotel_reports,
)
from tests.conftest import data_root


ODD = os.path.join(data_root(), "odd")


def test_approximate_distinct_guests_within_five_percent(spark, sf_mid):
    import duckdb

    got = {r.month_start: r.distinct_guests for r in hotel_reports.approx_distinct_guests_per_month(spark, sf_mid).collect()}
    con = duckdb.connect()
    exact = dict(
        con.execute(
            f"SELECT date_trunc('month', check_in_date)::DATE, count(DISTINCT customer_id)::DOUBLE "
            f"FROM '{sf_mid}/bookings.parquet' GROUP BY 1"
        ).fetchall()
    )
    assert got.keys() == exact.keys()
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)
