"""Incremental loads into raw tables: relational extracts, campaigns, weather.

Every load follows the same protocol: read the stored cursor, select the new
rows, stop if there are none, upsert them into the raw table (written as a
new version), and only then move the cursor, if it grows. A stop at any point
leaves the last committed versions readable; running the load again from
there reaches the same state as a run that never stopped, because rows at or
above the cursor merge again without change.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions.cursors import parse_cursor
from tillroll.operators.cleaning import clean_campaigns, clean_each_file
from tillroll.operators.joins import with_and_without
from tillroll.operators.merge import (
    BROADCAST_SOURCE_ROWS,
    INSERTED,
    UPDATED,
    ConflictingSourceRows,
    is_conflict,
    one_row_per_key,
    small_enough_to_broadcast,
    upsert,
)
from tillroll.operators.replay import cursor_steps, final_cursor, grown_cursor, kept_rows, last_row_per_key
from tillroll.plans.warehouse import Warehouse
from tillroll.schemas import INGESTED_AT, LoadSpec
from tillroll.sources import campaign_files
from tillroll.sources.shop import read_table, received, since
from tillroll.storage import range_columns
from tillroll.sources.weather import (
    checked_payloads,
    explode_hours,
    latest_hours,
    rejected_payloads,
    spread_payloads,
)

CAMPAIGNS = "marketing_campaigns"
# One row for each campaign file loaded on its own: how many campaigns it held and the cursor after it.
CAMPAIGN_RUNS = "marketing_campaign_runs"
# Marks "select campaign files from the stored file cursor".
STORED_TOKEN = "stored"
WEATHER = "weather"
WEATHER_REJECTS = "weather_rejects"
# Large weather tables are split by day, as each run brings recent ones.
WEATHER_DAY = "unix_date(CAST(timestamp AS DATE))"
# Days of the order span that no archive held yet.
WEATHER_WAITING = "weather_waiting"


# Column that tells what became of each row in a merge.
MARK = "__outcome"


@dataclass
class LoadResult:
    table: str
    loaded: bool
    cursor_before: str | None
    cursor_after: str | None
    # Keys that were new to the table, and keys that it held and that were merged again.
    inserted: int = 0
    updated: int = 0


def _target(wh: Warehouse, name: str, schema) -> DataFrame | None:
    """The stored table, or None before its first load."""
    return wh.read(name, schema) if wh.store.exists(name) else None


def merge_into(
    wh: Warehouse, name: str, schema, source: DataFrame, keys, insert_only=(INGESTED_AT,), at_most: int | None = None, along: str | None = None
) -> tuple[int, int]:
    """Upsert ``source`` into a stored table, commit it, and count the keys that were new and those that weren't.

    A first load writes the source as it is. A table smaller than one range
    is merged with one full outer join and written anew. A larger one is
    split into ranges of ``along`` (SQL for a whole number that later rows
    tend to have higher, by default the key), and only ranges that a source
    row falls into are read, merged and written. ``at_most`` is a known bound
    on the source's rows.
    """
    target = _target(wh, name, schema)
    if target is None or wh.store.size_bytes(name) < wh.range_bytes:
        return _commit(wh, name, schema, upsert(target, source, keys, insert_only, mark=MARK))
    source = source.persist()
    try:
        small = at_most is not None and at_most <= BROADCAST_SOURCE_ROWS or small_enough_to_broadcast(source)
        value = F.expr(along or keys[0])
        target, width, touched = _touched(wh, name, target, source, value)
        merged = upsert(target, source, keys, insert_only, broadcast_source=small, mark=MARK)
        split = merged.select("*", *range_columns(value, width)).hint("rebalance", "low")
        return _commit(wh, name, schema, split, lambda table: wh.store.replace_ranges(name, table, width, touched), ("width", "low"))
    except Exception as error:
        raise _named(error, name) from error
    finally:
        source.unpersist()


def _touched(wh: Warehouse, name: str, target: DataFrame, source: DataFrame, value) -> tuple[DataFrame, int, set[int] | None]:
    """What a write has to read of a table: the ranges that source rows fall into, or all of it to split it anew.

    Returns these rows, the width of the ranges and their lower bounds, None
    for the whole table.
    """
    width, whole = _range_width(wh, name, target, value)
    if whole:
        return target, width, None
    # At most one number for each range.
    touched = {row["low"] for row in source.select(range_columns(value, width)[1]).distinct().collect()}
    folders = [where for low, where in wh.store.ranges(name)[1].items() if low in touched]
    read = wh.spark.read.schema(target.schema).parquet(*folders) if folders else wh.spark.createDataFrame([], target.schema)
    return read, width, touched


def replace_rows(wh: Warehouse, name: str, replaced: DataFrame, fresh: DataFrame, key: str) -> None:
    """Put ``fresh`` in place of the rows of a stored table that have one of the ``replaced`` keys.

    A key may have any number of rows before and after. Of a large table only
    the ranges that hold a changed key are written. If these are most of a
    table that isn't split yet, it is written whole, which moves no kept rows
    between tasks.
    """
    target, value, split = wh.read(name), F.col(key), None
    if wh.store.size_bytes(name) >= wh.range_bytes:
        changed = replaced.select(key).union(fresh.select(key))
        target, width, touched = _touched(wh, name, target, changed, value)
        if touched is None:
            lows = changed.select(range_columns(value, width)[1]).distinct().count()
            split = 2 * lows <= wh.store.size_bytes(name) // wh.range_bytes
        elif touched:
            split = True
        else:
            return
    rows = with_and_without(target, replaced, key)[1].unionByName(fresh)
    if split:
        wh.store.replace_ranges(name, rows.select("*", *range_columns(value, width)).hint("rebalance", "low"), width, touched)
    else:
        wh.store.replace(name, rows)


def _range_width(wh: Warehouse, name: str, target: DataFrame, value) -> tuple[int, bool]:
    """Width of a table's ranges, and whether the table has to be split anew.

    That is so when its ranges have become four times too large or too many.
    """
    width, ranges = wh.store.ranges(name)
    wanted = wh.store.size_bytes(name) // wh.range_bytes
    if width is not None and wanted <= 4 * len(ranges) and len(ranges) <= 4 * wanted + 4:
        return width, False
    return _width(target, value, wanted), True


def _width(table: DataFrame, value, wanted: int) -> int:
    """Width of the ranges that split a table's values into as many as wanted."""
    low, high = table.agg(F.min(value), F.max(value)).first()
    return (int(high) - int(low)) // wanted + 1 if low is not None else 1


def _named(error: Exception, name: str) -> Exception:
    """The error, or the conflict in the source that caused it."""
    if is_conflict(error) and not isinstance(error, ConflictingSourceRows):
        return ConflictingSourceRows(f"{name}: the source repeats a key with different values")
    return error


def _commit(wh: Warehouse, name: str, schema, merged: DataFrame, write=None, also=()) -> tuple[int, int]:
    """Write a marked merge result; return how many rows were inserted and updated.

    They are counted where the rows are written, so it costs no extra pass.
    """
    seen = Observation()
    counts = [F.count_if(F.col(MARK) == outcome).alias(outcome) for outcome in (INSERTED, UPDATED)]
    table = merged.observe(seen, *counts).select(*schema.fieldNames(), *also)
    try:
        (write or (lambda whole: wh.store.replace(name, whole)))(table)
    except Exception as error:
        raise _named(error, name) from error
    return seen.get[INSERTED], seen.get[UPDATED]


# About how much of a Parquet file a value takes up.
VALUE_BYTES = 4


def _merge_extracts(wh: Warehouse, spec: LoadSpec, kept: DataFrame, extract_col: str, at_most: int) -> tuple[int, int]:
    """Merge the kept rows of some extracts into their raw table, and count the keys that were new and those that weren't.

    Stored and new rows meet in one aggregation, whose tasks each hold one
    stretch of the keys. A large table is split into ranges of the key from
    its first load on, and only those that a kept row falls into are read and
    written. ``at_most`` is a bound on the kept rows.
    """
    value, held, split = F.col(spec.keys[0]), _target(wh, spec.raw, spec.raw_schema), None
    if held is None:
        wanted = at_most * len(spec.raw_schema) * VALUE_BYTES // wh.range_bytes
        if wanted > 1:
            split = _width(kept, value, wanted), None
    elif wh.store.size_bytes(spec.raw) >= wh.range_bytes:
        held, *split = _touched(wh, spec.raw, held, kept, value)
    merged = last_row_per_key(kept, spec.keys, spec.column_names, extract_col, INGESTED_AT, held, MARK)
    if split is None:
        return _commit(wh, spec.raw, spec.raw_schema, merged)
    width, touched = split
    ranged = merged.select("*", *range_columns(value, width))
    return _commit(wh, spec.raw, spec.raw_schema, ranged, lambda table: wh.store.replace_ranges(spec.raw, table, width, touched), ("width", "low"))


def load_extracts(wh: Warehouse, spec: LoadSpec, extracts: DataFrame, extract_col: str = schemas.EXTRACTED_AT):
    """Load one or more extracts of a shop table into its raw table.

    Equivalent to loading the extracts one at a time in ``extract_col``
    order, each filtered by the cursor left by the ones before.
    """
    stored = wh.cursor(spec.cursor_name)
    start = parse_cursor(stored, spec.kind)
    batch = since(extracts, spec.cursor, start, spec.kind)
    steps = cursor_steps(batch, spec.cursor, extract_col, start, spec.kind).cache()
    try:
        extracts, rows, extracts_kept, grown = final_cursor(steps, start, spec.kind)
        if not extracts_kept:
            return LoadResult(spec.cursor_name, False, stored, stored)
        kept = kept_rows(batch, steps, spec.cursor, extract_col, extracts)
        merged = _merge_extracts(wh, spec, kept, extract_col, rows)
    finally:
        steps.unpersist()
    wh.step("merged", spec.cursor_name)
    after = stored
    if grown is not None:
        after = grown
        wh.advance({spec.cursor_name: after})
        wh.step("cursor", spec.cursor_name)
    return LoadResult(spec.cursor_name, True, stored, after, *merged)


def load_relational(
    wh: Warehouse, source_dir: str, specs=schemas.RELATIONAL_LOADS, until=None, after=None, before=None
) -> list[LoadResult]:
    """The five relational loads, in their fixed order, each on its own.

    A failing load does not stop the others and never moves its own cursor;
    the first failure is raised after all have run. ``until`` limits the
    loads to extracts received up to that time, ``after`` and ``before`` to
    those received from one time on and before another.
    """
    results, failures = [], []
    for spec in specs:
        extracts = received(read_table(wh.spark, source_dir, spec.source), schemas.EXTRACTED_AT, after, before)
        if until is not None:
            extracts = extracts.where(F.col(schemas.EXTRACTED_AT) <= F.lit(until).cast("timestamp"))
        try:
            results.append(load_extracts(wh, spec, extracts))
        except Exception as error:
            failures.append((spec.cursor_name, error))
    if failures:
        name, error = failures[0]
        raise RuntimeError(f"load of {name} failed") from error
    return results


def relational_warehouse(
    spark: SparkSession, source_dir: str, label: str = "relational", specs=schemas.RELATIONAL_LOADS
) -> Warehouse:
    """A new warehouse holding the relational raw tables, all five by default."""
    wh = Warehouse.fresh(spark, label, read_table(spark, source_dir, "load_cursors"))
    load_relational(wh, source_dir, specs)
    return wh


# ---------------------------------------------------------------------------
# Single-table jobs.

def _single_load(spark: SparkSession, source_dir: str, spec: LoadSpec) -> DataFrame:
    wh = Warehouse.fresh(spark, f"ingest-{spec.raw}", read_table(spark, source_dir, "load_cursors"))
    load_extracts(wh, spec, read_table(spark, source_dir, spec.source))
    return wh.read(spec.raw, spec.raw_schema)


def ingest_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw orders after replaying every weekly order extract."""
    return _single_load(spark, source_dir, schemas.ORDERS)


def ingest_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw customers after replaying every weekly customer extract."""
    return _single_load(spark, source_dir, schemas.CUSTOMERS)


def ingest_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw stores after replaying every weekly store extract."""
    return _single_load(spark, source_dir, schemas.STORES)


def ingest_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw products after replaying every weekly product extract."""
    return _single_load(spark, source_dir, schemas.PRODUCTS)


def ingest_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order items after replaying every weekly item extract."""
    return _single_load(spark, source_dir, schemas.ORDER_ITEMS)


def ingest_relational(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cursor table after the five relational loads."""
    return relational_warehouse(spark, source_dir).cursors()


def ingest_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """One run of the order load: the earliest extract with rows at or above the cursor."""
    wh = Warehouse.fresh(spark, "ingest-incremental", read_table(spark, source_dir, "load_cursors"))
    spec = schemas.ORDERS
    orders = read_table(spark, source_dir, spec.source)
    start = parse_cursor(wh.cursor(spec.cursor_name), spec.kind)
    first = since(orders, spec.cursor, start, spec.kind).agg(F.min(schemas.EXTRACTED_AT)).collect()[0][0]
    if first is not None:
        load_extracts(wh, spec, orders.where(F.col(schemas.EXTRACTED_AT) == F.lit(first)))
    return wh.read(spec.raw, spec.raw_schema)


def advance_watermarks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cursors moved to the high-water mark of one batch per relational table.

    The batch of a table is every row at or above its stored cursor. Each
    cursor moves to the batch maximum when the batch is not empty and the
    maximum is larger in the column's type (or nothing was stored); the cursor
    table is rewritten as one upsert.
    """
    cursors = read_table(spark, source_dir, "load_cursors")
    wh = Warehouse.fresh(spark, "watermarks", cursors)
    moves = {}
    for spec in schemas.RELATIONAL_LOADS:
        stored = wh.cursor(spec.cursor_name)
        start = parse_cursor(stored, spec.kind)
        batch = since(read_table(spark, source_dir, spec.source), spec.cursor, start, spec.kind)
        grown = batch.agg(grown_cursor(F.max(spec.cursor), start, spec.kind)).collect()[0][0]
        if grown is not None:
            moves[spec.cursor_name] = grown
    wh.advance(moves)
    return wh.cursors().select("table_name", "watermark_value")


def _append_extracts(wh: Warehouse, name: str, extracts: DataFrame) -> None:
    """Start a table with the first extract, then add the later ones to it."""
    first = extracts.agg(F.min(schemas.EXTRACTED_AT)).first()[0]
    is_first = F.col(schemas.EXTRACTED_AT).eqNullSafe(F.lit(first))
    wh.store.append(name, extracts.where(is_first))
    wh.store.append(name, extracts.where(~is_first))


def ingest_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order extract appended to a history table, with no cursor or dedup."""
    wh = Warehouse.fresh(spark, "orders-history")
    _append_extracts(wh, "orders_history", read_table(spark, source_dir, "shop_orders"))
    return wh.read("orders_history", schemas.ORDERS.source_schema)


def append_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order-item extract appended as it comes, without dedup."""
    wh = Warehouse.fresh(spark, "items-append")
    _append_extracts(wh, "order_items_log", read_table(spark, source_dir, "shop_order_items"))
    return wh.read("order_items_log", schemas.ORDER_ITEMS.source_schema)


def replace_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Truncate-and-load: each order extract in turn takes the place of the target's contents."""
    wh = Warehouse.fresh(spark, "orders-replace")
    orders = read_table(spark, source_dir, "shop_orders")
    # One short row for each extract.
    for row in orders.select(schemas.EXTRACTED_AT).distinct().orderBy(schemas.EXTRACTED_AT).collect():
        wh.store.replace("orders_latest", orders.where(F.col(schemas.EXTRACTED_AT) == F.lit(row[0])))
        wh.store.clean_up("orders_latest")
    return wh.read("orders_latest", schemas.ORDERS.source_schema)


def upsert_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The second customer extract merged into a target holding the first."""
    wh = Warehouse.fresh(spark, "customers-upsert")
    customers = read_table(spark, source_dir, "shop_customers")
    times = [r[0] for r in customers.select(schemas.EXTRACTED_AT).distinct().orderBy(schemas.EXTRACTED_AT).limit(2).collect()]
    schema = schemas.CUSTOMERS.source_schema
    wh.store.replace("customers", customers.where(F.col(schemas.EXTRACTED_AT) == F.lit(times[0])))
    if len(times) > 1:
        source = one_row_per_key(customers.where(F.col(schemas.EXTRACTED_AT) == F.lit(times[1])), ["customer_id"])
        merge_into(wh, "customers", schema, source, ["customer_id"], insert_only=())
    return wh.read("customers", schema)


# ---------------------------------------------------------------------------
# Campaign files.

def load_campaigns(
    wh: Warehouse,
    lines: DataFrame,
    run_at: datetime | None = None,
    aliases: dict[str, str] | None = None,
    select_from: str | None = STORED_TOKEN,
) -> LoadResult:
    """One campaign-file load: new dated files, parsed, cleaned and upserted.

    Files whose token is at or after ``select_from`` are selected; by default
    that is the stored file cursor. The cursor moves to the newest selected
    token when at least one cleaned row survived and the token is larger.
    With no selected file nothing is written.
    """
    run_at = run_at or datetime.now(timezone.utc)
    stored = wh.cursor(schemas.CAMPAIGN_CURSOR)
    threshold = stored if select_from == STORED_TOKEN else select_from
    newest = campaign_files.newest_token(lines, threshold)
    if newest is None:
        return LoadResult(schemas.CAMPAIGN_CURSOR, False, stored, stored)
    rows = campaign_files.scan_campaign_csv(lines, threshold)
    cleaned = clean_campaigns(rows, aliases).withColumn(INGESTED_AT, F.lit(run_at).cast("timestamp")).persist()
    try:
        survived = cleaned.limit(1).count() > 0
        merged = merge_into(wh, CAMPAIGNS, schemas.RAW_CAMPAIGNS, cleaned, ["campaign_id"])
    finally:
        cleaned.unpersist()
    wh.step("merged", schemas.CAMPAIGN_CURSOR)
    after = stored
    if survived and (stored is None or newest > stored):
        after = newest
        wh.advance({schemas.CAMPAIGN_CURSOR: newest})
        wh.step("cursor", schemas.CAMPAIGN_CURSOR)
    return LoadResult(schemas.CAMPAIGN_CURSOR, True, stored, after, *merged)


def load_campaign_files(wh: Warehouse, lines: DataFrame, select_from: str | None, run_at: datetime | None = None) -> LoadResult:
    """Any number of campaign-file loads, one for each selected file in the order of the keys, as one job.

    Every file is cleaned alone. The last file in which a campaign survives
    has its values, as if each were merged into the table left by those before
    it. The cursor after each file goes to ``marketing_campaign_runs``; files
    that are loaded again are listed again.
    """
    stored = wh.cursor(schemas.CAMPAIGN_CURSOR)
    cleaned = clean_each_file(campaign_files.scan_campaign_csv(lines, select_from)).persist()
    try:
        others = [name for name in cleaned.columns if name != "campaign_id"]
        last = cleaned.groupBy("campaign_id").agg(F.max(F.struct(*others)).alias("last")).select("campaign_id", "last.*").drop("file_key")
        stamp = F.lit(run_at or datetime.now(timezone.utc)).cast("timestamp")
        merged = merge_into(wh, CAMPAIGNS, schemas.RAW_CAMPAIGNS, last.withColumn(INGESTED_AT, stamp), ["campaign_id"])
        wh.step("merged", schemas.CAMPAIGN_CURSOR)
        counts = cleaned.groupBy("file_key").agg(F.count("*").alias("campaigns"))
        runs = campaign_files.select_new_files(lines, select_from).join(counts, "file_key", "left")
        # One short row for each file.
        grown = F.max(F.when(F.col("campaigns") > 0, F.col("file_date"))).over(Window.orderBy("file_key"))
        after = F.greatest(F.lit(stored).cast("string"), grown).alias("watermark_value")
        runs = runs.select("file_key", F.coalesce("campaigns", F.lit(0)).alias("campaigns"), after, stamp.alias("loaded_at")).persist()
        newest = runs.agg(F.max("watermark_value")).first()[0]
        wh.store.append(CAMPAIGN_RUNS, runs)
        runs.unpersist()
    finally:
        cleaned.unpersist()
    if newest != stored:
        wh.advance({schemas.CAMPAIGN_CURSOR: newest})
        wh.step("cursor", schemas.CAMPAIGN_CURSOR)
    return LoadResult(schemas.CAMPAIGN_CURSOR, True, stored, newest, *merged)


def ingest_campaigns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw campaigns after one load of the dated campaign files."""
    wh = Warehouse.fresh(spark, "ingest-campaigns", read_table(spark, source_dir, "load_cursors"))
    load_campaigns(wh, read_table(spark, source_dir, "campaign_lines"))
    return wh.read(CAMPAIGNS, schemas.RAW_CAMPAIGNS)


def ingest_campaign_objects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw campaigns after one load of campaign files kept as whole objects."""
    wh = Warehouse.fresh(spark, "ingest-campaign-objects", read_table(spark, source_dir, "load_cursors"))
    load_campaigns(wh, campaign_files.records(read_table(spark, source_dir, "campaign_files")))
    return wh.read(CAMPAIGNS, schemas.RAW_CAMPAIGNS)


# ---------------------------------------------------------------------------
# Weather.

def load_weather(wh: Warehouse, payloads: DataFrame, orders: DataFrame, run_at: datetime | None = None) -> LoadResult:
    """Parse payloads, report rejects, upsert hourly rows, move the order-id cursor.

    The cursor moves to the largest order id at or above the stored one when
    rows were loaded and that id is larger.
    """
    run_at = run_at or datetime.now(timezone.utc)
    stored = wh.cursor(schemas.WEATHER_CURSOR)
    checked = checked_payloads(spread_payloads(payloads)).persist()
    try:
        stamp = F.lit(run_at).cast("timestamp")
        wh.store.append(WEATHER_REJECTS, rejected_payloads(checked).withColumn("checked_at", stamp))
        has_hours = checked.where(F.col("reason").isNull() & (F.size("hourly.time") > 0)).limit(1).count() > 0
        if not has_hours:
            return LoadResult(schemas.WEATHER_CURSOR, False, stored, stored)
        hours = latest_hours(explode_hours(checked)).withColumn(INGESTED_AT, stamp)
        merged = merge_into(wh, WEATHER, schemas.RAW_WEATHER, hours, ["location", "timestamp"], along=WEATHER_DAY)
    finally:
        checked.unpersist()
    wh.step("merged", schemas.WEATHER_CURSOR)
    start = parse_cursor(stored, "long")
    newer = orders if start is None else orders.where(F.col("order_id") >= F.lit(start))
    grown = newer.agg(grown_cursor(F.max("order_id"), start, "long")).collect()[0][0]
    after = stored
    if grown is not None:
        after = grown
        wh.advance({schemas.WEATHER_CURSOR: after})
        wh.step("cursor", schemas.WEATHER_CURSOR)
    return LoadResult(schemas.WEATHER_CURSOR, True, stored, after, *merged)


def ingest_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw hourly weather after loading every saved payload."""
    wh = Warehouse.fresh(spark, "ingest-weather", read_table(spark, source_dir, "load_cursors"))
    load_weather(wh, read_table(spark, source_dir, "weather_payloads"), read_table(spark, source_dir, "shop_orders"))
    return wh.read(WEATHER, schemas.RAW_WEATHER)


def fetch_payloads(
    wh: Warehouse,
    locations: DataFrame,
    orders: DataFrame,
    fetch,
    chunk_days: int = 31,
    partitions: int | None = None,
    until: date | None = None,
) -> DataFrame:
    """Request weather for each location over the span of the new orders.

    The span covers the order dates of orders at or above the stored weather
    cursor (an order id), and ends no later than ``until`` (default: today in
    UTC), since an archive holds no future hours. Later days of the span are
    noted and requested by the first run for which they are past. Requests run on the executors; the responses
    are saved to the ``weather_payloads`` table before anything parses them,
    so a retried task never loads a response twice. Returns the saved payloads.
    """
    from tillroll.sources.weather import fetch_weather, weather_requests

    stored = wh.cursor(schemas.WEATHER_CURSOR)
    start = parse_cursor(stored, "long")
    newer = orders if start is None else orders.where(F.col("order_id") >= F.lit(start))
    until = until or datetime.now(timezone.utc).date()
    span = newer.agg(F.to_date(F.min("order_date")).alias("lo"), F.to_date(F.max("order_date")).alias("hi")).collect()[0]
    waiting = wh.read(WEATHER_WAITING).first() if wh.store.exists(WEATHER_WAITING) else (None, None)
    first = min((day for day in (span["lo"], waiting[0]) if day is not None), default=None)
    last = max((day for day in (span["hi"], waiting[1]) if day is not None), default=None)
    places = locations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "city", "latitude", "longitude"
    ).dropDuplicates(["city"])
    requests = weather_requests(places, first, last if last is None else min(last, until), chunk_days)
    fetched = fetch_weather(requests, fetch, partitions)
    payload_id = F.xxhash64("location", "start_date", "end_date", "fetched_at")
    saved = fetched.select(payload_id.alias("payload_id"), "location", "start_date", "end_date", "fetched_at", "payload")
    wh.store.append("weather_payloads", saved)
    if last is not None:
        still = (max(first, until + timedelta(days=1)), last) if last > until else (None, None)
        wh.store.replace(WEATHER_WAITING, wh.spark.createDataFrame([still], "first date, last date"))
    return wh.read("weather_payloads", schemas.WEATHER_PAYLOADS)
