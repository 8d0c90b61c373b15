"""Incremental loads: set-based replay against a one-extract-at-a-time loop,
the cursor protocol case by case, and the laws of the keyed upsert."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.oracle import as_multiset
from tillroll import schemas
from tillroll.functions.cursors import format_cursor, parse_cursor
from tillroll.operators.merge import ConflictingSourceRows, one_row_per_key, upsert
from tillroll.plans import ingest
from tillroll.plans.ingest import load_extracts, load_relational
from tillroll.plans.recovery import StoppedForDrill, resume_after_stop, stop_at
from tillroll.plans.warehouse import Warehouse
from tillroll.session import run_folder
from tillroll.storage import TableStore


def _pandas(source_dir, name):
    return pq.read_table(os.path.join(source_dir, f"{name}.parquet")).to_pandas()


def _value(v):
    if v is None or (not isinstance(v, str) and pd.isna(v)):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def replay_one_at_a_time(source_dir, spec):
    """Load each extract in turn, exactly as a weekly run would."""
    cursors = _pandas(source_dir, "load_cursors")
    stored = cursors.loc[cursors.table_name == spec.cursor_name, "watermark_value"]
    cursor = parse_cursor(stored.iloc[0], spec.kind) if len(stored) else None
    extracts = _pandas(source_dir, spec.source)
    names = spec.column_names
    state, loose = {}, []
    for when, rows in sorted(extracts.groupby("extracted_at"), key=lambda kv: kv[0]):
        batch = []
        for rec in rows.to_dict("records"):
            value = _value(rec[spec.cursor])
            if spec.kind == "date" and value is not None and hasattr(value, "date") and not isinstance(value, type(cursor)):
                value = value.date() if isinstance(value, datetime) else value
            if value is None or (cursor is not None and value < cursor):
                continue
            batch.append(tuple(_value(rec[c]) for c in names))
        batch = list(dict.fromkeys(batch))
        if not batch:
            continue
        for row in batch:
            key = tuple(row[names.index(k)] for k in spec.keys)
            if any(k is None for k in key):
                loose.append(row + (when.to_pydatetime(),))
            elif key in state:
                state[key] = row + (state[key][-1],)
            else:
                state[key] = row + (when.to_pydatetime(),)
        top = max(r[names.index(spec.cursor)] for r in batch)
        if cursor is None or top > cursor:
            cursor = top
    return list(state.values()) + loose, format_cursor(cursor, spec.kind)


@pytest.mark.parametrize("spec", schemas.RELATIONAL_LOADS, ids=lambda s: s.raw)
@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_replay_equals_one_extract_at_a_time(spark, spec, folder):
    source_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    wh = Warehouse.fresh(spark, "replay-test", spark.read.parquet(f"{source_dir}/load_cursors.parquet"))
    load_extracts(wh, spec, spark.read.parquet(f"{source_dir}/{spec.source}.parquet"))
    got = [tuple(r) for r in wh.read(spec.raw, spec.raw_schema).collect()]
    want, cursor = replay_one_at_a_time(source_dir, spec)
    assert as_multiset(got) == as_multiset(want)
    assert wh.cursor(spec.cursor_name) == cursor


# ---------------------------------------------------------------------------
# The cursor protocol on tiny order batches, all on 2026-05-13 UTC.

def _at(hour):
    return datetime(2026, 5, 13, hour, tzinfo=timezone.utc)


def _orders(spark, rows, extracted_hour=12):
    data = [(oid, 1, 1, _at(8), "pending", ts, _at(extracted_hour)) for oid, ts in rows]
    return spark.createDataFrame(data, schemas.ORDERS.source_schema)


def _warehouse(spark, stored):
    rows = [("raw.orders", stored, datetime(2026, 5, 13, 9, 30, tzinfo=timezone.utc))] if stored else []
    return Warehouse.fresh(spark, "cursor-case", spark.createDataFrame(rows, schemas.CURSOR_TABLE))


def _completed_at(wh):
    return wh.cursors().where(F.col("table_name") == "raw.orders").select("completed_at").collect()


def test_new_rows_move_the_cursor(spark):
    wh = _warehouse(spark, "2026-05-13 03:00:00+00:00")
    load_extracts(wh, schemas.ORDERS, _orders(spark, [(7301, _at(5)), (7305, _at(7))]))
    assert wh.cursor("raw.orders") == "2026-05-13 07:00:00+00:00"
    assert wh.read("orders").count() == 2


def test_boundary_rows_merge_without_moving_the_cursor(spark):
    wh = _warehouse(spark, "2026-05-13 03:00:00+00:00")
    before = _completed_at(wh)
    result = load_extracts(wh, schemas.ORDERS, _orders(spark, [(7301, _at(3)), (7305, _at(3))]))
    assert result.loaded and result.cursor_after == "2026-05-13 03:00:00+00:00"
    assert _completed_at(wh) == before
    assert wh.read("orders").count() == 2


def test_first_load_creates_the_cursor(spark):
    wh = _warehouse(spark, None)
    load_extracts(wh, schemas.ORDERS, _orders(spark, [(7301, _at(5)), (7305, _at(7))]))
    assert wh.cursor("raw.orders") == "2026-05-13 07:00:00+00:00"


def test_empty_batch_writes_nothing(spark):
    wh = _warehouse(spark, "2026-05-13 03:00:00+00:00")
    result = load_extracts(wh, schemas.ORDERS, _orders(spark, []))
    assert not result.loaded
    assert not wh.store.exists("orders")
    assert wh.cursor("raw.orders") == "2026-05-13 03:00:00+00:00"


def test_failed_merge_keeps_the_cursor(spark, monkeypatch):
    wh = _warehouse(spark, "2026-05-13 03:00:00+00:00")
    real_replace = wh.store.replace

    def failing(name, df):
        if name == "orders":
            raise OSError("storage unavailable")
        return real_replace(name, df)

    monkeypatch.setattr(wh.store, "replace", failing)
    with pytest.raises(OSError):
        load_extracts(wh, schemas.ORDERS, _orders(spark, [(7301, _at(5)), (7305, _at(7))]))
    assert wh.cursor("raw.orders") == "2026-05-13 03:00:00+00:00"


def test_microseconds_appear_in_the_cursor_only_when_present(spark):
    wh = _warehouse(spark, "2026-05-13 03:00:00+00:00")
    late = datetime(2026, 5, 13, 7, 0, 0, 250, tzinfo=timezone.utc)
    load_extracts(wh, schemas.ORDERS, _orders(spark, [(7301, late)]))
    assert wh.cursor("raw.orders") == "2026-05-13 07:00:00.000250+00:00"


def test_ids_compare_as_numbers_not_text(spark):
    rows = [("raw.order_items", "9", datetime(2026, 1, 1, tzinfo=timezone.utc))]
    wh = Warehouse.fresh(spark, "id-cursor", spark.createDataFrame(rows, schemas.CURSOR_TABLE))
    items = spark.createDataFrame(
        [(10, 1, 1, 1, None, _at(12)), (8, 1, 1, 1, None, _at(12))], schemas.ORDER_ITEMS.source_schema
    )
    load_extracts(wh, schemas.ORDER_ITEMS, items)
    assert wh.cursor("raw.order_items") == "10"
    assert [r[0] for r in wh.read("order_items").collect()] == [10]


def test_late_edit_below_the_cursor_is_never_loaded(spark):
    wh = _warehouse(spark, "2026-05-13 03:00:00+00:00")
    first = _orders(spark, [(7301, _at(5))], extracted_hour=12)
    second = _orders(spark, [(7301, _at(3)), (7305, _at(7))], extracted_hour=13)
    load_extracts(wh, schemas.ORDERS, first.unionByName(second))
    stored = {r["order_id"]: r["updated_at"] for r in wh.read("orders").collect()}
    assert stored[7301] == datetime(2026, 5, 13, 5)
    assert wh.cursor("raw.orders") == "2026-05-13 07:00:00+00:00"


# ---------------------------------------------------------------------------
# Upsert laws.

KV = "k long, v string, w long"


@pytest.mark.parametrize("broadcast", [False, True])
def test_upsert_replaces_inserts_and_keeps(spark, broadcast):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (None, "n", 0)], KV)
    source = spark.createDataFrame([(2, None, 21), (3, "c", 30), (None, "m", 1)], KV)
    merged = upsert(target, source, ["k"], broadcast_source=broadcast)
    got = sorted(merged.collect(), key=lambda r: (r.k is None, r.k or 0, r.v or ""))
    assert [tuple(r) for r in got] == [(1, "a", 10), (2, None, 21), (3, "c", 30), (None, "m", 1), (None, "n", 0)]


@pytest.mark.parametrize("broadcast", [False, True])
def test_upsert_twice_equals_once(spark, broadcast):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], KV)
    source = spark.createDataFrame([(2, "x", 21), (3, "c", 30)], KV)
    once = upsert(target, source, ["k"], broadcast_source=broadcast)
    twice = upsert(once, source, ["k"], broadcast_source=broadcast)
    assert sorted(once.collect()) == sorted(twice.collect())


@pytest.mark.parametrize("broadcast", [False, True])
def test_composite_keys_and_target_only_columns(spark, broadcast):
    target = spark.createDataFrame([(1, "x", 5, "keep")], "a long, b string, v long, note string")
    source = spark.createDataFrame([(1, "x", 6), (1, "y", 7)], "a long, b string, v long")
    got = sorted(tuple(r) for r in upsert(target, source, ["a", "b"], broadcast_source=broadcast).collect())
    assert got == [(1, "x", 6, "keep"), (1, "y", 7, None)]


@pytest.mark.parametrize("broadcast", [False, True])
def test_key_only_source_inserts_only(spark, broadcast):
    target = spark.createDataFrame([(1, "a", 10)], KV)
    source = spark.createDataFrame([(1,), (4,)], "k long")
    got = sorted(tuple(r) for r in upsert(target, source, ["k"], broadcast_source=broadcast).collect())
    assert got == [(1, "a", 10), (4, None, None)]


def test_conflicting_source_rows_are_rejected_and_nothing_is_written(spark):
    wh = Warehouse.fresh(spark, "conflict")
    target = spark.createDataFrame([(1, "a", 10)], KV)
    wh.store.replace("t", target)
    before = wh.store.locations("t")
    source = one_row_per_key(spark.createDataFrame([(1, "x", 1), (1, "y", 1), (2, "z", 2), (2, "z", 2)], KV), ["k"])
    with pytest.raises(ConflictingSourceRows):
        ingest.merge_into(wh, "t", wh.read("t").schema, source, ["k"], insert_only=())
    assert wh.store.locations("t") == before
    assert [tuple(r) for r in wh.read("t").collect()] == [(1, "a", 10)]


def test_exact_copies_in_the_source_count_once(spark):
    source = spark.createDataFrame([(2, "z", 2), (2, "z", 2), (None, "n", 0)], KV)
    got = [tuple(r) for r in one_row_per_key(source, ["k"]).collect()]
    assert as_multiset(got) == as_multiset([(2, "z", 2), (None, "n", 0)])


# ---------------------------------------------------------------------------
# Restart after a stop.


@pytest.mark.parametrize("step,table", [("merged", "raw.customers"), ("cursor", "raw.orders"), ("merged", "raw.order_items")])
def test_restart_reaches_the_uninterrupted_state(spark, small_dir, step, table):
    whole = ingest.relational_warehouse(spark, small_dir, "uninterrupted")
    resumed, cursors = resume_after_stop(spark, small_dir, step, table)
    want = sorted(tuple(r) for r in whole.cursors().select("table_name", "watermark_value").collect())
    assert sorted(tuple(r) for r in cursors.collect()) == want
    for spec in schemas.RELATIONAL_LOADS:
        a = whole.read(spec.raw, spec.raw_schema).collect()
        b = resumed.read(spec.raw, spec.raw_schema).collect()
        assert as_multiset(a) == as_multiset(b), spec.raw


@pytest.mark.parametrize("broadcast", [False, True])
def test_insert_only_stamp_is_kept_on_update(spark, broadcast):
    target = spark.createDataFrame([(1, "a", 100), (2, "b", 200)], "k long, v string, _ingested_at long")
    source = spark.createDataFrame([(1, "x", 900), (3, "c", 300)], "k long, v string, _ingested_at long")
    got = sorted(tuple(r) for r in upsert(target, source, ["k"], ("_ingested_at",), broadcast).collect())
    assert got == [(1, "x", 100), (2, "b", 200), (3, "c", 300)]


def test_second_run_merges_into_a_stored_table(spark, odd_dir):
    """Two runs of the order load, split at an extract, equal one run."""
    whole = ingest.ingest_orders(spark, odd_dir).collect()
    wh = Warehouse.fresh(spark, "two-runs", spark.read.parquet(f"{odd_dir}/load_cursors.parquet"))
    orders = spark.read.parquet(f"{odd_dir}/shop_orders.parquet")
    cut = F.lit("2026-03-01").cast("timestamp")
    load_extracts(wh, schemas.ORDERS, orders.where(F.col("extracted_at") < cut))
    load_extracts(wh, schemas.ORDERS, orders.where(F.col("extracted_at") >= cut))
    assert as_multiset(wh.read("orders").collect()) == as_multiset(whole)


def test_merge_step_rejects_a_conflicting_source_before_writing(spark):
    wh = Warehouse.fresh(spark, "conflict-merge")
    schema = "k long, v string, w long"
    wh.store.replace("t", spark.createDataFrame([(1, "a", 10)], schema))
    before = wh.store.locations("t")
    source = one_row_per_key(spark.createDataFrame([(1, "x", 1), (1, "y", 1)], schema), ["k"])
    with pytest.raises(ConflictingSourceRows):
        ingest.merge_into(wh, "t", spark.createDataFrame([], schema).schema, source, ["k"], insert_only=())
    assert wh.store.locations("t") == before


@pytest.mark.parametrize("range_bytes,source_rows", [(5_000, 0), (5_000, 1 << 40), (1 << 40, 0)])
def test_all_merge_plans_of_a_stored_table_agree(spark, odd_dir, monkeypatch, range_bytes, source_rows):
    """A large stored table is merged by ranges, with a broadcast or a shuffle, and a small one as a whole."""
    monkeypatch.setattr(ingest, "BROADCAST_SOURCE_ROWS", source_rows)
    monkeypatch.setattr(ingest, "small_enough_to_broadcast", lambda source: source.count() <= source_rows)
    whole = ingest.ingest_orders(spark, odd_dir).collect()
    wh = Warehouse.fresh(spark, "merge-plans", spark.read.parquet(f"{odd_dir}/load_cursors.parquet"))
    wh.range_bytes = range_bytes
    orders = spark.read.parquet(f"{odd_dir}/shop_orders.parquet")
    cut = F.lit("2026-06-01").cast("timestamp")
    load_extracts(wh, schemas.ORDERS, orders.where(F.col("extracted_at") < cut))
    load_extracts(wh, schemas.ORDERS, orders.where(F.col("extracted_at") >= cut))
    assert as_multiset(wh.read("orders").collect()) == as_multiset(whole)


def test_a_merge_leaves_untouched_ranges_as_they_are(spark):
    """Only ranges with a source row are written, new keys above all others get ranges of their own."""
    def table(keys, value):
        return spark.createDataFrame([(key, value) for key in keys], "k long, v string")

    wh = Warehouse.fresh(spark, "ranges")
    wh.range_bytes = 2_000
    schema = table([], "").schema
    assert ingest.merge_into(wh, "t", schema, table(range(1000), "a"), ["k"], ()) == (1000, 0)
    assert ingest.merge_into(wh, "t", schema, table([3], "b"), ["k"], ()) == (0, 1)
    width, before = wh.store.ranges("t")
    assert len(before) > 1
    assert ingest.merge_into(wh, "t", schema, table([5, 6, 999, 1000 + 2 * width], "c"), ["k"], ()) == (1, 3)
    after = wh.store.ranges("t")[1]
    touched = {key - key % width for key in (5, 6, 999, 1000 + 2 * width)}
    assert {low for low in after if after[low] != before.get(low)} == touched
    want = {key: "a" for key in range(1000)} | {3: "b"} | {key: "c" for key in (5, 6, 999, 1000 + 2 * width)}
    assert {r.k: r.v for r in wh.read("t", schema).collect()} == want and wh.read("t").count() == len(want)
    wh.store.clean_up("t")
    assert {r.k: r.v for r in wh.read("t", schema).collect()} == want


def test_a_large_first_load_is_split_so_that_the_next_leaves_old_ranges(spark, small_dir):
    wh = Warehouse.fresh(spark, "split-first", spark.read.parquet(f"{small_dir}/load_cursors.parquet"))
    wh.range_bytes = 10_000
    items = spark.read.parquet(f"{small_dir}/shop_order_items.parquet")
    cut = F.lit("2026-10-01").cast("timestamp")
    load_extracts(wh, schemas.ORDER_ITEMS, items.where(F.col("extracted_at") < cut))
    before = wh.store.ranges("order_items")[1]
    load_extracts(wh, schemas.ORDER_ITEMS, items.where(F.col("extracted_at") >= cut))
    after = wh.store.ranges("order_items")[1]
    assert len(before) > 2 and sum(after[low] != where for low, where in before.items()) == 1
    assert as_multiset(wh.read("order_items").collect()) == as_multiset(ingest.ingest_order_items(spark, small_dir).collect())


@pytest.mark.parametrize("changed", [[995, 997], range(0, 1000, 7)])
def test_rows_are_replaced_in_few_ranges_or_in_the_whole_table(spark, changed):
    wh = Warehouse.fresh(spark, "replaced")
    wh.range_bytes = 1_000
    wh.store.replace("t", spark.range(1000).selectExpr("id AS k", "'a' AS v"))
    keys = spark.createDataFrame([(k,) for k in changed], "k long")
    for value in ("b", "c"):
        ingest.replace_rows(wh, "t", keys, keys.selectExpr("k", f"'{value}' AS v"), "k")
        assert as_multiset(wh.read("t").collect()) == as_multiset([(k, value if k in changed else "a") for k in range(1000)])


@pytest.mark.parametrize("max_rows", [2, 100])
def test_rows_with_and_without_some_ids(spark, max_rows):
    from tillroll.operators.joins import with_and_without

    table = spark.createDataFrame([(k,) for k in [None, *range(50), 7, 45]], "k long")
    ids = spark.createDataFrame([(k,) for k in (1, 7, 40, 41, 45, 49, 60)], "k long")
    found, others = ([r.k for r in part.collect()] for part in with_and_without(table, ids, "k", max_rows))
    assert sorted(found) == [1, 7, 7, 40, 41, 45, 45, 49]
    assert len(others) == 45 and None in others and not set(found) & set(others)


def test_versions_and_appends(spark):
    """A frame opened before a switch still reads, and a second append doubles the rows."""
    store = TableStore(spark, run_folder(spark, "versions"))
    rows = spark.range(5)
    store.append("t", rows)
    opened = store.read("t")
    store.append("t", rows)
    assert store.read("t").count() == 10
    store.replace("t", spark.range(3))
    assert opened.count() == 5 and store.read("t").count() == 3
    store.clean_up("t")
    assert store.read("t").count() == 3 and len(store.locations("t")) == 1


def test_a_stop_ends_the_whole_load(spark, small_dir):
    wh = Warehouse.fresh(spark, "stop", spark.read.parquet(f"{small_dir}/load_cursors.parquet"))
    wh.on_step = stop_at("merged", schemas.CUSTOMERS.cursor_name)
    with pytest.raises(StoppedForDrill):
        load_relational(wh, small_dir)
    assert [spec.raw for spec in schemas.RELATIONAL_LOADS if wh.store.exists(spec.raw)] == ["orders", "customers"]
