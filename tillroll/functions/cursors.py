"""Load cursor values: stored as text, compared in the column's own type.

Formats of the stored text, by cursor kind:

* ``timestamp``: ``yyyy-MM-dd HH:mm:ss+00:00``, with ``.ffffff`` microseconds
  after the seconds when they are not zero;
* ``date``: ``yyyy-MM-dd``;
* ``long``: the decimal integer.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_cursor(text: str | None, kind: str):
    """Typed value of stored cursor text; None for no cursor."""
    if text is None:
        return None
    if kind == "timestamp":
        value = datetime.fromisoformat(text)
        if value.tzinfo is None:
            value = value.replace(tzinfo=timezone.utc)
        return value.astimezone(timezone.utc)
    if kind == "date":
        return date.fromisoformat(text)
    if kind == "long":
        return int(text)
    raise ValueError(f"unknown cursor kind {kind}")


def format_cursor(value, kind: str) -> str | None:
    """Stored text of a typed cursor value."""
    if value is None:
        return None
    if kind == "timestamp":
        value = value.astimezone(timezone.utc) if value.tzinfo else value
        text = value.strftime("%Y-%m-%d %H:%M:%S")
        if value.microsecond:
            text += f".{value.microsecond:06d}"
        return text + "+00:00"
    if kind == "date":
        return value.isoformat()
    return str(int(value))


def cursor_text(value: Column, kind: str) -> Column:
    """Stored text of a cursor column, computed in Spark (session zone UTC)."""
    if kind == "timestamp":
        seconds = F.date_format(value, "yyyy-MM-dd HH:mm:ss")
        micros = F.date_format(value, "SSSSSS")
        return F.concat(
            seconds, F.when(micros != "000000", F.concat(F.lit("."), micros)).otherwise(F.lit("")), F.lit("+00:00")
        )
    if kind == "date":
        return F.date_format(value, "yyyy-MM-dd")
    return value.cast("long").cast("string")


def cursor_literal(value, kind: str) -> Column:
    """A typed literal, so the comparison is pushed down to the scan."""
    if kind == "timestamp":
        return F.lit(value).cast("timestamp")
    if kind == "date":
        return F.lit(value).cast("date")
    return F.lit(value).cast("long")
