"""Strict parsers from text to typed values; unreadable text becomes null.

All of them are built-in expressions, so they run inside whole-stage code
generation, and none of them passes a value through a binary float.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer, or a decimal whose fraction is only zeros (12.0 is 12).
_INTEGER_TEXT = r"^[+-]?[0-9]+(\.0*)?\z"
# A calendar date written yyyy-MM-dd.
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# An optional minus, digits, and an optional point followed by digits.
_MONEY_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
# Quoted fields, with a doubled quote for a quote; spaces belong to a field.
_CSV_OPTIONS = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_id(text: Column | str) -> Column:
    """Long from integer text or from a decimal with a zero fraction."""
    t = _col(text)
    whole = F.regexp_extract(t, r"^([+-]?[0-9]+)", 1)
    return F.when(t.rlike(_INTEGER_TEXT), whole.try_cast("long"))


def calendar_date(text: Column | str) -> Column:
    """Date from yyyy-MM-dd text naming a real day; anything else is null."""
    t = _col(text)
    return F.when(t.rlike(_DATE_TEXT), F.try_to_date(t, "yyyy-MM-dd"))


def money(text: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Exact decimal from plain decimal text, rounded half away from zero."""
    t = _col(text)
    return F.when(t.rlike(_MONEY_TEXT), t.try_cast(f"decimal({precision},{scale})"))


def csv_fields(record: Column | str, width: int) -> Column:
    """The first ``width`` fields of one CSV record, as an array.

    A quoted field may hold commas and line breaks, and a doubled quote inside
    it is one quote. Empty fields, quoted or not, and missing ones are null;
    other text is kept exactly, untrimmed.
    """
    names = [f"c{i}" for i in range(width)]
    fields = F.from_csv(_col(record), ", ".join(f"{name} string" for name in names), _CSV_OPTIONS)
    return F.array(*[fields[name] for name in names])
