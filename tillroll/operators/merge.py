"""Keyed upsert, and the source checks that make it safe.

``upsert`` merges a source into a target on a single or composite key, as one
full outer join: a matched target row takes every non-key source column,
source nulls included; an unmatched source row is inserted; other target rows
stay. Keys match with ``=``, so a null key never matches and is inserted.
Columns only the target has survive. Columns named in ``insert_only`` (the
load stamp) keep the target's value on update and take the source's on insert.
With ``mark``, a column of that name tells what became of each row.

A source must hold one row per non-null key. ``one_row_per_key`` collapses
exact copies and fails the write when a key carries different values; it
costs one partial aggregation and no extra pass over the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONFLICT_MESSAGE = "upsert source repeats a key with different values"


class ConflictingSourceRows(ValueError):
    """The upsert source holds one key with different values."""


def _key_is_null(keys) -> Column:
    cond = None
    for k in keys:
        c = F.col(k).isNull()
        cond = c if cond is None else cond | c
    return cond


def one_row_per_key(source: DataFrame, keys) -> DataFrame:
    """Collapse exact copies per key; a key with different values fails.

    Rows with a null key part are kept as they are, each grouped alone under
    a row id: they never match.
    """
    keys = list(keys)
    others = [c for c in source.columns if c not in keys]
    alone = source.withColumn("__alone", F.when(_key_is_null(keys), F.monotonically_increasing_id()))
    if not others:
        return alone.groupBy(*keys, "__alone").agg(F.count(F.lit(1)).alias("__n")).select(*keys)
    row = F.struct(*[F.col(c) for c in others])
    grouped = alone.groupBy(*keys, "__alone").agg(F.min(row).alias("lo"), F.max(row).alias("hi"))
    checked = grouped.select(
        *keys,
        F.when(F.col("lo").eqNullSafe(F.col("hi")), F.col("hi"))
        .otherwise(F.raise_error(F.lit(CONFLICT_MESSAGE)))
        .alias("row"),
    )
    return checked.select(*keys, *[F.col(f"row.{c}").alias(c) for c in others])


# Largest source, in rows, merged by broadcasting it to the target's tasks.
BROADCAST_SOURCE_ROWS = 500_000


def _merged_columns(target: DataFrame, source: DataFrame, keys, insert_only, in_source, in_target):
    out = []
    columns = list(target.columns) + [c for c in source.columns if c not in target.columns]
    for c in columns:
        if c in insert_only and c in source.columns and c in target.columns:
            value = F.when(in_target, F.col(f"t.{c}")).otherwise(F.col(f"s.{c}"))
        elif c in source.columns and c in target.columns:
            value = F.when(in_source, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}"))
        elif c in source.columns:
            value = F.col(f"s.{c}")
        else:
            value = F.col(f"t.{c}")
        out.append(value.alias(c))
    return out


# Values of the mark: the source row was new, or it met a target row. Null: a target row that no source row met.
INSERTED, UPDATED = "inserted", "updated"


def upsert(
    target: DataFrame | None, source: DataFrame, keys, insert_only=(), broadcast_source: bool = False, mark: str | None = None
):
    """The target after merging ``source`` on ``keys`` (lazy; nothing written).

    With no target (a first load) the source is the result, without a join.
    By default the merge is one full outer join, which shuffles both sides.
    With ``broadcast_source`` (for a source known to be small) the source is
    broadcast into a left join with the target, so the target is never
    shuffled; source rows that matched no target row are found by an anti
    join against the matched keys, which are no more than the source.
    """
    keys = list(keys)
    marked = [] if mark is None else [mark]
    if target is None:
        return source.select("*", *[F.lit(INSERTED).alias(m) for m in marked])
    t = target.withColumn("__in_target", F.lit(True)).alias("t")
    s = source.withColumn("__in_source", F.lit(True)).alias("s")
    on = [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys]
    in_source = F.col("s.__in_source").isNotNull()
    in_target = F.col("t.__in_target").isNotNull()
    outcome = F.when(in_source & in_target, F.lit(UPDATED)).when(in_source, F.lit(INSERTED))
    columns = [*_merged_columns(target, source, keys, insert_only, in_source, in_target), *[outcome.alias(m) for m in marked]]
    if not broadcast_source:
        return t.join(s, on, "full").select(*columns)
    small = F.broadcast(s)
    updated = t.join(small, on, "left").select(*columns)
    matched = (
        t.select(*[F.col(f"t.{k}") for k in keys], "__in_target")
        .join(small.select(*[F.col(f"s.{k}") for k in keys], "__in_source"), on, "inner")
        .select(*[F.col(f"s.{k}").alias(k) for k in keys])
        .distinct()
    )
    fresh = source.join(F.broadcast(matched), keys, "left_anti").select("*", *[F.lit(INSERTED).alias(m) for m in marked])
    return updated.unionByName(fresh, allowMissingColumns=True).select(*updated.columns)


def small_enough_to_broadcast(source: DataFrame, max_rows: int = BROADCAST_SOURCE_ROWS) -> bool:
    """Whether ``source`` has at most ``max_rows`` rows."""
    return source.count() <= max_rows


def is_conflict(error: BaseException) -> bool:
    """Whether a failed write was stopped by ``one_row_per_key``."""
    return CONFLICT_MESSAGE in str(error)
