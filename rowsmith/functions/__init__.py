"""Column expressions shared by the operators and jobs."""

from rowsmith.functions.text import (
    has_word,
    same_text,
    starts_with_ignore_case,
    text_key,
    words,
)
from rowsmith.functions.dates import parse_date, years_crossed
from rowsmith.functions.money import money, round_money

__all__ = [
    "has_word",
    "same_text",
    "starts_with_ignore_case",
    "text_key",
    "words",
    "parse_date",
    "years_crossed",
    "money",
    "round_money",
]
