"""Surrogate keys.

A key is a 60-bit integer taken from the MD5 digest of the natural value's
text (the decimal text of an id, the text of a city). It depends on that text
alone, so the same id gets the same key in every table and every run, and it
needs no lookup table or shuffle. A null value gets a null key. At 10^8
distinct values the chance of any collision is about 0.4%; the uniqueness
checks on the key columns catch one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(value: Column | str) -> Column:
    """64-bit key of a value, computed from its string form."""
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")
