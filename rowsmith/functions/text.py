"""Text comparison and word splitting as native Spark expressions.

Stored text is never cleaned, so comparisons follow one rule everywhere:
equality ignores case and trailing blanks but not leading ones, the way a
case-insensitive database collation compares padded strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters and digits.
WORD_PATTERN = r"[\p{L}\p{N}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_key(c: Column | str) -> Column:
    """Comparison key of a text value: lower case, trailing blanks removed."""
    return F.rtrim(F.lower(_col(c)))


def same_text(c: Column | str, value: str) -> Column:
    """True when the column equals ``value`` ignoring case and trailing blanks.

    NULL stays NULL, so a filter drops it.
    """
    return text_key(c) == F.lit(value.lower().rstrip(" "))


def starts_with_ignore_case(c: Column | str, prefix: str) -> Column:
    """``col LIKE 'prefix%'`` under a case-insensitive collation.

    Leading blanks are part of the value, so they must match the prefix too.
    """
    return F.startswith(F.lower(_col(c)), F.lit(prefix.lower()))


def words(c: Column | str) -> Column:
    """Array of the lower-cased words of a text value (NULL for NULL).

    Words are taken from the stored text first and lower-cased afterwards, so a
    letter whose lower-case form is not a letter cannot split a word.
    """
    raw = F.regexp_extract_all(_col(c), F.lit(WORD_PATTERN), 0)
    return F.transform(raw, lambda w: F.lower(w))


def has_word(c: Column | str, word: str) -> Column:
    """True when ``word`` (any case) is one of the value's words; NULL for NULL."""
    return F.array_contains(words(c), F.lit(word.lower()))
