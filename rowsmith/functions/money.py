"""Exact money arithmetic. Amounts are decimals end to end, never doubles."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(10, 2)
WIDE_MONEY = DecimalType(18, 2)
SUM_MONEY = DecimalType(38, 2)


def money(value: str | int | Decimal) -> Column:
    """A decimal literal with two places (``money('50.00')``)."""
    return F.lit(Decimal(str(value))).cast(DecimalType(18, 2))


def round_money(c: Column, precision: int = 10) -> Column:
    """Round to cents half away from zero and fit ``decimal(precision, 2)``."""
    return F.round(c, 2).cast(DecimalType(precision, 2))
