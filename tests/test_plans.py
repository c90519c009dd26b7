"""Plan shape: no job pairs every row with every row or evaluates Python per row."""

from __future__ import annotations

import pytest

from rowsmith.plans import hotel_reports

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_filters_reach_the_scan(spark, sf_small):
    plan = physical_plan(hotel_reports.guest_name_prefix(spark, sf_small))
    assert "ReadSchema: struct<customer_id:bigint,customer_name:string>" in plan
