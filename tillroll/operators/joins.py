"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is shipped whole to every executor. A key map of
# two longs per row stays near 50 MB at this bound.
BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The bound (default ``BROADCAST_ROWS``) is checked with a count. Beyond it the join stays a shuffle join, and adaptive execution splits
    skewed keys.
    """
    max_rows = BROADCAST_ROWS if max_rows is None else max_rows
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def with_and_without(table: DataFrame, ids: DataFrame, key: str, max_rows: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Rows of ``table`` that have one of the ``ids`` (a whole number, each given once), and the others.

    Beyond ``max_rows`` ids, the lowest are broadcast and only rows above them
    are shuffled. So little of the table moves when most ids are among the
    newest.
    """
    max_rows = BROADCAST_ROWS if max_rows is None else max_rows
    many = ids.count()
    if many <= max_rows:
        few = F.broadcast(ids)
        return table.join(few, key, "left_semi"), table.join(few, key, "left_anti")
    bound = F.lit(int(ids.approxQuantile(key, [max_rows / many / 2], max_rows / many / 4)[0]))
    above = F.col(key) >= bound
    low, high = F.broadcast(ids.where(~above)), ids.where(above)
    below = table.where(F.coalesce(~above, F.lit(True)))
    parts = [(below, low), (table.where(above), high)]
    found, others = ([rows.join(some, key, how) for rows, some in parts] for how in ("left_semi", "left_anti"))
    return found[0].unionByName(found[1]), others[0].unionByName(others[1])
