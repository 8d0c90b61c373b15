"""Streams over landed files end equal to the batch loads."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.oracle import as_multiset
from tillroll.operators.cleaning import CITY_ALIASES
from tillroll.plans import ingest
from tillroll.plans.warehouse import Warehouse
from tillroll.session import run_folder
from tillroll.streaming.orders import stream_order_extracts
from tillroll.streaming.weather import stream_weather_payloads


def _land(df, order_col, landing, last_first=False):
    values = sorted(r[0] for r in df.select(order_col.alias("k")).distinct().collect())
    for value in reversed(values) if last_first else values:
        df.where(order_col == F.lit(value)).coalesce(1).write.mode("append").parquet(landing)


def _wh(spark, base, source_dir):
    wh = Warehouse(spark, f"{base}/warehouse")
    wh.store.replace("pipeline_metadata", spark.read.parquet(f"{source_dir}/load_cursors.parquet"))
    return wh


def test_order_stream_equals_replay(spark, odd_dir):
    base = run_folder(spark, "test-stream-orders")
    orders = spark.read.parquet(f"{odd_dir}/shop_orders.parquet")
    first_weeks = orders.where(F.col("extracted_at") < F.lit("2025-09-01").cast("timestamp"))
    _land(first_weeks, F.col("extracted_at"), f"{base}/landing")
    wh = _wh(spark, base, odd_dir)
    stream_order_extracts(wh, f"{base}/landing", f"{base}/checkpoint", files_per_batch=1)
    _land(orders.where(F.col("extracted_at") >= F.lit("2025-09-01").cast("timestamp")), F.col("extracted_at"),
          f"{base}/landing")
    got = stream_order_extracts(wh, f"{base}/landing", f"{base}/checkpoint", files_per_batch=4).collect()
    want = ingest.ingest_orders(spark, odd_dir).collect()
    assert as_multiset(got) == as_multiset(want)


def test_order_stream_stopped_between_merge_and_cursor_equals_replay(spark, odd_dir):
    """Extracts land latest first, and the first run stops before it stores its cursor."""
    base = run_folder(spark, "test-stream-stop")
    orders = spark.read.parquet(f"{odd_dir}/shop_orders.parquet")
    _land(orders, F.date_format("extracted_at", "yyyy-MM"), f"{base}/landing", last_first=True)
    wh = _wh(spark, base, odd_dir)

    def stop(step, table):
        if step == "merged":
            raise RuntimeError("stopped by the test")

    wh.on_step = stop
    with pytest.raises(StreamingQueryException):
        stream_order_extracts(wh, f"{base}/landing", f"{base}/checkpoint")
    wh.on_step = None
    got = stream_order_extracts(wh, f"{base}/landing", f"{base}/checkpoint").collect()
    assert as_multiset(got) == as_multiset(ingest.ingest_orders(spark, odd_dir).collect())


def test_weather_stream_equals_one_load(spark, small_dir):
    """The later fetches land and are loaded first."""
    base = run_folder(spark, "test-stream-weather")
    payloads = spark.read.parquet(f"{small_dir}/weather_payloads.parquet")
    month = F.date_format("fetched_at", "yyyy-MM")
    middle = sorted(r[0] for r in payloads.select(month).collect())[payloads.count() // 2]
    orders = spark.read.parquet(f"{small_dir}/shop_orders.parquet")
    wh = _wh(spark, base, small_dir)
    for part in (payloads.where(month >= middle), payloads.where(month < middle)):
        _land(part, month, f"{base}/landing", last_first=True)
        got = stream_weather_payloads(wh, f"{base}/landing", f"{base}/checkpoint", orders)
    want = ingest.ingest_weather(spark, small_dir)
    cols = [c for c in want.columns if c != "_ingested_at"]
    assert as_multiset(got.select(cols).collect()) == as_multiset(want.select(cols).collect())
