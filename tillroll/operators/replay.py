"""Replaying a run of extracts under the load cursor, as one set-based job.

A load keeps, from each extract in turn, the rows whose cursor column is at or
after the cursor, then moves the cursor to the highest value it kept when that
is larger. Because the highest row of an extract is kept exactly when it is at
or after the cursor, the cursor before extract *i* is the running maximum of
the starting cursor and the high-water marks of the extracts before *i*. That
is one window over the per-extract maxima (one row per extract), so a whole
backlog of extracts is replayed in one pass instead of one job per extract,
with the same result as loading them one at a time.

The merge then leaves the last kept row of each key (by extract), with the
extract time of its first kept row as the load stamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.cursors import cursor_literal, cursor_text
from tillroll.operators.merge import INSERTED, UPDATED


def cursor_steps(batch: DataFrame, cursor: str, extract_col: str, start, kind: str) -> DataFrame:
    """Per extract: its row count, high-water mark and the cursor it is filtered with."""
    marks = batch.groupBy(extract_col).agg(F.count(F.lit(1)).alias("rows"), F.max(cursor).alias("high_water"))
    before = F.max("high_water").over(Window.orderBy(extract_col).rowsBetween(Window.unboundedPreceding, -1))
    if start is not None:
        before = F.greatest(cursor_literal(start, kind), before)
    return marks.withColumn("cursor_before", before)


# Most extracts whose cursors are shipped whole to every task (one row each).
BROADCAST_EXTRACTS = 100_000


def kept_rows(batch: DataFrame, steps: DataFrame, cursor: str, extract_col: str, extracts: int | None = None) -> DataFrame:
    """Rows of each extract at or after the cursor that extract is read with.

    ``extracts`` is the number of rows of ``steps`` when known; within the
    bound the cursor table is broadcast, so the batch is never shuffled here.
    """
    filters = steps.select(extract_col, "cursor_before")
    if extracts is not None and extracts <= BROADCAST_EXTRACTS:
        filters = F.broadcast(filters)
    joined = batch.join(filters, extract_col)
    keep = F.col("cursor_before").isNull() | (F.col(cursor) >= F.col("cursor_before"))
    return joined.where(F.col(cursor).isNotNull() & keep).drop("cursor_before")


def grown_cursor(high, start, kind: str):
    """Stored text of ``high`` when it is larger than ``start``, else null.

    ``high`` is an aggregate column; the comparison is made in Spark in the
    column's type, and the text is formatted there too.
    """
    grows = high.isNotNull() if start is None else high > cursor_literal(start, kind)
    return F.when(grows, cursor_text(high, kind))


def final_cursor(steps: DataFrame, start, kind: str):
    """(extracts, batch rows, extracts that kept rows, new cursor text or None).

    The batch row count bounds the number of kept rows, and so the size of
    the upsert source built from them.
    """
    kept = F.col("cursor_before").isNull() | (F.col("high_water") >= F.col("cursor_before"))
    row = steps.agg(
        F.count(F.lit(1)).alias("extracts"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
        F.count(F.when(kept & F.col("high_water").isNotNull(), True)).alias("kept"),
        grown_cursor(F.max("high_water"), start, kind).alias("next"),
    ).collect()[0]
    return row["extracts"], row["rows"], row["kept"], row["next"]


def last_row_per_key(kept: DataFrame, keys, columns, extract_col: str, stamp: str, held: DataFrame | None = None, mark: str | None = None) -> DataFrame:
    """The newest kept row of each key, stamped with its first extract time.

    Rows with a null key part never match a stored row, so each is passed on
    as its own insert: it is grouped alone, under a row id, in the same single
    aggregation as the rest.

    ``held`` are stored rows. They count as older than any extract and keep
    their stamp, so the result is the stored table after the merge, at the
    price of one shuffle. Column ``mark`` then tells what became of each row.

    The rows are dealt by ranges of the key, so each task has keys that lie
    close together.
    """
    keys = list(keys)
    others = [c for c in columns if c not in keys]
    null_key = None
    for k in keys:
        c = F.col(k).isNull()
        null_key = c if null_key is None else null_key | c
    rows = kept.select(*columns, extract_col)
    if held is not None:
        rows = rows.withColumn(stamp, F.lit(None).cast("timestamp")).withColumn("__held", F.lit(False))
        rows = rows.unionByName(held.select(*columns, F.lit(None).cast("timestamp").alias(extract_col), stamp, F.lit(True).alias("__held")))
    alone = rows.withColumn("__alone", F.when(null_key, F.monotonically_increasing_id()))
    newest = F.max(F.struct(F.col(extract_col), *[F.col(c) for c in others])).alias("newest")
    first, was_held = F.min(extract_col), F.lit(False)
    if held is not None:
        was_held = F.max("__held")
        first = F.when(was_held, F.max(stamp)).otherwise(first)
    grouped = alone.repartitionByRange(*keys, "__alone").groupBy(*keys, "__alone").agg(newest, first.alias(stamp), was_held.alias("__held"))
    came = F.col(f"newest.{extract_col}").isNotNull()
    outcome = [] if mark is None else [F.when(came & F.col("__held"), UPDATED).when(came, INSERTED).alias(mark)]
    return grouped.select(*keys, *[F.col(f"newest.{c}").alias(c) for c in others], stamp, *outcome)
