"""Date parsing and calendar arithmetic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted spellings of a date held as text, tried in this order:
# ISO first, then month-first with dashes.
DATE_FORMATS = ("yyyy-MM-dd", "MM-dd-yyyy")


def parse_date(c: Column | str, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse text to a date, trying each format in turn; NULL when none fits.

    Surrounding white space is ignored. Impossible dates (month 13, day 40) are
    NULL rather than errors, so junk text never stops a job.
    """
    text = F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"(?U)^\s+|\s+$", "")
    return F.coalesce(*[F.try_to_date(text, fmt) for fmt in formats])


def years_crossed(start: Column, end: Column) -> Column:
    """Calendar-year boundaries crossed from ``start`` to ``end``.

    31 December to 1 January counts 1, which is how a SQL ``DATEDIFF(YEAR, ..)``
    counts; whole elapsed years would count 0.
    """
    return F.year(end) - F.year(start)
