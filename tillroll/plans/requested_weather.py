"""A weather run that asks for the days it needs.

The open orders give a span of days. Each city's hourly weather is asked for on
these days and on those that an earlier run asked for in vain. What the archive
has is merged into the raw weather table; days it doesn't have yet are noted,
so that the next run asks again.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions.cursors import parse_cursor
from tillroll.plans.ingest import WEATHER, WEATHER_DAY, LoadResult, merge_into
from tillroll.plans.warehouse import Warehouse
from tillroll.schemas import INGESTED_AT
from tillroll.sources.shop import order_date_range, read_table
from tillroll.sources.weather import checked_payloads, explode_hours, latest_hours, spread_payloads

# Spans of days, by location, that were asked for and not answered yet.
UNANSWERED = "weather_unanswered"
_SPANS = "location string, first_day date, last_day date"


def saved_hours(payloads: DataFrame) -> DataFrame:
    """The hours that saved payloads hold, the newest answer for each location and time."""
    return latest_hours(explode_hours(checked_payloads(spread_payloads(payloads))))


def _days(spans: DataFrame) -> DataFrame:
    return spans.select("location", F.explode(F.sequence("first_day", "last_day")).alias("day")).distinct()


def _spans(days: DataFrame) -> DataFrame:
    """Runs of neighbouring days of each location."""
    place = F.row_number().over(Window.partitionBy("location").orderBy("day"))
    runs = days.withColumn("run", F.date_sub("day", place)).groupBy("location", "run")
    return runs.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day")).drop("run")


def load_requested_weather(
    wh: Warehouse, orders: DataFrame, locations: DataFrame, archive: DataFrame, run_at: datetime | None = None
) -> LoadResult:
    """Merge the weather of the open orders' days, as far as ``archive`` has it.

    ``archive`` holds one row for each location and ``timestamp``. Without an
    order at or above the stored cursor nothing is asked for or written. The
    cursor moves to the largest such order id if rows were loaded.
    """
    stored = wh.cursor(schemas.WEATHER_CURSOR)
    start = parse_cursor(stored, "long")
    span = order_date_range(orders, start).first()
    if span["max_id_for_range"] is None or span["start_date"] is None:
        return LoadResult(schemas.WEATHER_CURSOR, False, stored, stored)
    cities = locations.where("city IS NOT NULL").select(
        F.col("city").alias("location"), F.lit(span["start_date"]).cast("date").alias("first_day"), F.lit(span["end_date"]).cast("date").alias("last_day")
    )
    wanted = _days(cities.union(wh.read(UNANSWERED, wh.spark.createDataFrame([], _SPANS).schema)))
    day = F.to_date("timestamp")
    hours = archive.withColumn("day", day).join(wanted, ["location", "day"], "left_semi").persist()
    try:
        waiting = wanted.join(hours.select("location", "day").distinct(), ["location", "day"], "left_anti")
        loaded, merged = not hours.isEmpty(), (0, 0)
        if loaded:
            stamp = F.lit(run_at or datetime.now(timezone.utc)).cast("timestamp")
            source = hours.drop("day").withColumn(INGESTED_AT, stamp)
            merged = merge_into(wh, WEATHER, schemas.RAW_WEATHER, source, ["location", "timestamp"], along=WEATHER_DAY)
            wh.step("merged", schemas.WEATHER_CURSOR)
        wh.store.replace(UNANSWERED, _spans(waiting))
    finally:
        hours.unpersist()
    after = stored
    if loaded and (start is None or span["max_id_for_range"] > start):
        after = str(span["max_id_for_range"])
        wh.advance({schemas.WEATHER_CURSOR: after})
        wh.step("cursor", schemas.WEATHER_CURSOR)
    return LoadResult(schemas.WEATHER_CURSOR, loaded, stored, after, *merged)


def refresh_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw weather table after one run that the saved payloads answer."""
    wh = Warehouse.fresh(spark, "refresh-weather", read_table(spark, source_dir, "load_cursors"))
    archive = saved_hours(read_table(spark, source_dir, "weather_payloads"))
    load_requested_weather(wh, read_table(spark, source_dir, "shop_orders"), read_table(spark, source_dir, "locations"), archive)
    return wh.read(WEATHER, schemas.RAW_WEATHER)
