"""Dated campaign CSV drops: selecting new files and parsing them.

The input is a table of file lines (``file_key``, ``line_no``, ``line``), the
text of each dropped object. Only keys whose last path segment ends with an
underscore, eight digits and ``.csv`` are campaign files; the digits are the
file's date token and are compared with the stored file cursor as text.

Each file is parsed with its own header: line 1 names the columns in that
file's order, and data fields are bound to columns by name, so files that list
columns in different orders line up. The header of every file is joined to its
data lines; no file is ever gathered into one task.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parsing import csv_fields
from tillroll.schemas import CAMPAIGN_TEXT_FIELDS

# A dated campaign file: the last path segment ends _YYYYMMDD.csv.
DATED_FILE = r"(^|/)[^/]*_([0-9]{8})\.csv$"
# Text of the file cursor when none is stored: every dated file is new.
NO_FILE_CURSOR = "00000000"


def file_token(key) -> F.Column:
    """The date token of a dated file key; empty text for other keys."""
    return F.regexp_extract(key, DATED_FILE, 2)


def dated_lines(lines: DataFrame, cursor: str | None = None) -> DataFrame:
    """Lines of dated files whose token is at or after the cursor."""
    token = file_token(F.col("file_key"))
    selected = lines.where(F.col("file_key").rlike(DATED_FILE))
    if cursor is not None:
        selected = selected.where(token >= F.lit(cursor))
    return selected


def select_new_files(lines: DataFrame, cursor: str | None = None) -> DataFrame:
    """One row per new dated file: ``file_key`` and its ``file_date`` token."""
    return (
        dated_lines(lines.select("file_key"), cursor)
        .distinct()
        .select("file_key", file_token(F.col("file_key")).alias("file_date"))
    )


def _is_blank(line) -> F.Column:
    return line.rlike(r"^\s*$")


def scan_campaign_csv(lines: DataFrame, cursor: str | None = None, fields=CAMPAIGN_TEXT_FIELDS) -> DataFrame:
    """Data rows of the selected files as text, bound to columns by header name.

    Blank lines are skipped. A column missing from a file's header, or a field
    missing from a short line, is null; so is an empty field.
    """
    selected = dated_lines(lines, cursor)
    first = selected.where(F.col("line_no") == 1)
    # No header has more fields than its commas allow; longer records hold nothing that has a name.
    width = first.agg(F.max(F.size(F.split("line", ",")))).first()[0] or 1
    headers = first.select("file_key", csv_fields("line", width).alias("header"))
    data = selected.where((F.col("line_no") > 1) & ~_is_blank(F.col("line"))).select(
        "file_key", "line_no", csv_fields("line", width).alias("fields")
    )
    bound = data.join(headers, "file_key")
    columns = []
    for name in fields:
        position = F.array_position(F.col("header"), F.lit(name)).cast("int")
        columns.append(F.when(position > 0, F.try_element_at(F.col("fields"), position)).alias(name))
    return bound.select("file_key", "line_no", *columns)


def records(files: DataFrame) -> DataFrame:
    """The CSV records of whole objects ``(file_key, content)``, as ``line_no`` and ``line``.

    A record ends at a line break outside quotes. Text between two quotes is
    every second part of the object once it is cut at its quotes. Record ends
    are marked with a character that is escaped where the text itself holds it.
    """
    end, escape = "\u001e", "\u001b"
    content = F.regexp_replace("content", "^\ufeff", "")
    for plain, escaped in ((escape, "0"), (end, "1")):
        content = F.replace(content, F.lit(plain), F.lit(escape + escaped))
    parts = F.split(content, '"', -1)
    outside = F.transform(parts, lambda part, place: F.when(place % 2 == 0, F.regexp_replace(part, "\r?\n", end)).otherwise(part))
    lines = dated_lines(files).select("file_key", F.posexplode(F.split(F.array_join(outside, '"'), end, -1)).alias("place", "line"))
    line = F.col("line")
    for plain, escaped in ((end, "1"), (escape, "0")):
        line = F.replace(line, F.lit(escape + escaped), F.lit(plain))
    return lines.select("file_key", (F.col("place") + 1).cast("long").alias("line_no"), line.alias("line"))


def newest_token(lines: DataFrame, cursor: str | None = None) -> str | None:
    """Largest date token among the selected files, None when none is new."""
    row = dated_lines(lines.select("file_key"), cursor).agg(F.max(file_token(F.col("file_key")))).collect()[0]
    return row[0]
