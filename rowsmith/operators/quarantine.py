"""Load a raw feed under declared rules, splitting clean rows from refused ones.

Exact repeated rows count once and are not refused. Each distinct row is
refused once for every rule it breaks: ``primary_key`` (key NULL, or carried
by two or more different rows, then all of them), ``foreign_key`` (a non-NULL
reference missing from the *clean* parent) and ``length`` (text longer than
its declared limit, as stored). Clean rows plus refused rows equal the
distinct input rows.

All rules are evaluated on one projection of the distinct rows: conflicting
keys come from a partial aggregation, references from anti-join markers, and
lengths from expressions, so the feed is scanned once per table.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.operators.dedupe import conflicting_keys


@dataclass(frozen=True)
class Reference:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class LoadRules:
    """Rules of one table: key, reported row key, length limits, references."""

    table: str
    key: str | None
    row_key: str
    lengths: dict[str, int] = field(default_factory=dict)
    references: tuple[Reference, ...] = ()


def _any(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, cols) if cols else F.lit(False)


def clean_of(judged: DataFrame, columns: list[str]) -> DataFrame:
    """The rows of a judged table that break no rule."""
    return judged.where(F.size("_rules") == 0).select(*columns)


def refusals_of(judged: DataFrame, rules: LoadRules) -> DataFrame:
    """One row per refused row and broken rule: table_name, row_key, rule."""
    return judged.select(
        F.lit(rules.table).alias("table_name"),
        F.col(rules.row_key).cast("string").alias("row_key"),
        F.explode("_rules").alias("rule"),
    )


def judge_rows(raw: DataFrame, rules: LoadRules, clean_parents: dict[str, DataFrame]) -> DataFrame:
    """The distinct rows of ``raw`` with ``_rules``, the names of the rules each breaks."""
    rows = raw.distinct()
    flagged = rows
    if rules.key is not None:
        clashing = conflicting_keys(rows, rules.key).withColumn("_clash", F.lit(True))
        flagged = flagged.join(clashing, rules.key, "left")
        pk_broken = F.col(rules.key).isNull() | F.col("_clash").isNotNull()
    else:
        pk_broken = F.lit(False)
    fk_checks = []
    for i, ref in enumerate(rules.references):
        marker = f"_ref{i}"
        parents = (
            clean_parents[ref.parent]
            .select(F.col(ref.parent_column).alias(marker))
            .where(F.col(marker).isNotNull())
            .distinct()
        )
        flagged = flagged.join(parents, F.col(ref.column) == F.col(marker), "left")
        fk_checks.append(F.col(ref.column).isNotNull() & F.col(marker).isNull())
    len_broken = _any([F.coalesce(F.length(c) > n, F.lit(False)) for c, n in rules.lengths.items()])
    broken = F.array(
        F.when(pk_broken, F.lit("primary_key")),
        F.when(_any(fk_checks), F.lit("foreign_key")),
        F.when(len_broken, F.lit("length")),
    )
    return flagged.withColumn("_rules", F.filter(broken, lambda r: r.isNotNull())).select(*raw.columns, "_rules")
