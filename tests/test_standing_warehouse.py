"""A warehouse that outlives a run: nights, checked publication, repair and requested weather."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.oracle import as_multiset, normal
from tests.test_loads import _pandas, _value
from tillroll import schemas
from tillroll.functions.cursors import format_cursor, parse_cursor
from tillroll.operators.cleaning import clean_campaigns
from tillroll.plans import ingest, refresh
from tillroll.plans.marts import MART_ORDER
from tillroll.plans.publish import LIMITS, Limits, publish, published_marts, remove_unpublished
from tillroll.plans.reconcile import reconcile
from tillroll.plans.requested_weather import UNANSWERED, load_requested_weather, saved_hours
from tillroll.plans.warehouse import Warehouse
from tillroll.sources.campaign_files import file_token, scan_campaign_csv
from tillroll.sources.shop import read_table

CUT = datetime(2026, 7, 1, tzinfo=timezone.utc)


def plain_nights(source_dir, spec):
    """Load the extracts of two nights one at a time; per night the counts and the cursor."""
    cursors = _pandas(source_dir, "load_cursors")
    stored = cursors.loc[cursors.table_name == spec.cursor_name, "watermark_value"]
    cursor, held, out = parse_cursor(stored.iloc[0], spec.kind) if len(stored) else None, set(), []
    extracts = _pandas(source_dir, spec.source)
    for night, part in ((1, extracts[extracts.extracted_at < CUT]), (2, extracts[extracts.extracted_at >= CUT])):
        merged = set()
        for _, rows in sorted(part.groupby("extracted_at"), key=lambda item: item[0]):
            values = [(_value(record[spec.cursor]), record[spec.keys[0]]) for record in rows.to_dict("records")]
            kept = [(value, key) for value, key in values if value is not None and (cursor is None or value >= cursor)]
            merged |= {key for _, key in kept}
            cursor = max([value for value, _ in kept] + ([] if cursor is None else [cursor]), default=None)
        out.append((night, spec.cursor_name, len(merged - held), len(merged & held), len(held | merged), format_cursor(cursor, spec.kind)))
        held |= merged
    return out


def test_both_nights_equal_a_plain_replay(spark, small_dir):
    found = {(r.night, r.table_name): tuple(r) for r in refresh.refresh_standing_warehouse(spark, small_dir).collect()}
    assert len(found) == 14
    for spec in schemas.RELATIONAL_LOADS:
        for row in plain_nights(small_dir, spec):
            assert found[row[:2]] == row
    cursors = {r.table_name: r.watermark_value for r in read_table(spark, small_dir, "load_cursors").collect()}
    lines, token = read_table(spark, small_dir, "campaign_lines"), file_token(F.col("file_key"))
    first = {r.campaign_id for r in clean_campaigns(scan_campaign_csv(lines.where(token < "20260701"), cursors["raw.marketing_campaigns"])).collect()}
    newest = found[1, "raw.marketing_campaigns"][5]
    second = {r.campaign_id for r in clean_campaigns(scan_campaign_csv(lines, newest)).collect()}
    assert found[1, "raw.marketing_campaigns"][2:5] == (len(first), 0, len(first))
    assert found[2, "raw.marketing_campaigns"][2:5] == (len(second - first), len(second & first), len(first | second))
    payloads = read_table(spark, small_dir, "weather_payloads")
    early, late = ({(r.location, r.timestamp) for r in saved_hours(payloads.where(F.col("fetched_at").between(*span))).collect()} for span in (("1970-01-01", "2026-06-30 23:59:59.999999"), ("2026-07-01", "2100-01-01")))
    assert found[1, "raw.weather"][2:5] == (len(early), 0, len(early))
    assert found[2, "raw.weather"][2:5] == (len(late - early), len(late & early), len(early | late))


@pytest.fixture(scope="module")
def loaded(spark, small_dir):
    return refresh.loaded_warehouse(spark, small_dir, "standing-test")


def test_an_error_leaves_readers_with_the_old_marts(spark, small_dir, loaded):
    locations = read_table(spark, small_dir, "locations")
    strict, loose = LIMITS | {("fct_orders", "not_null", "quantity"): Limits(error_above=-1)}, dict.fromkeys({"not_null", "unique", "relationships", "accepted_values", "accepted_range"}, Limits("warn"))
    loose |= {name: Limits("warn") for name in ("check_campaign_dates", "check_campaign_budget", "check_campaign_duration", "check_order_before_signup", "check_future_orders", "check_price_outliers")}
    checks = publish(loaded, locations, strict).collect()
    assert len(checks) == 137 and {r.status for r in checks if (r.model, r.check, r.column) == ("fct_orders", "not_null", "quantity")} == {"error"}
    assert published_marts(loaded) == {}
    assert {r.status for r in publish(loaded, locations, loose).collect()} == {"pass", "warn"}
    shown = published_marts(loaded)
    assert tuple(shown) == MART_ORDER
    folders = {name: mart.inputFiles() for name, mart in shown.items()}
    publish(loaded, locations, strict)
    assert {name: mart.inputFiles() for name, mart in published_marts(loaded).items()} == folders
    remove_unpublished(loaded)
    assert len(loaded.mart_sets) == 1 and published_marts(loaded)["fct_orders"].count() > 0


def test_failures_are_judged_by_severity_and_thresholds(spark):
    from tillroll.plans.publish import judge

    report = spark.createDataFrame([("m", "unique", "a", 0, ""), ("m", "unique", "b", 50, ""), ("m", "unique", "c", 51, ""), ("m", "rule", None, 51, ""), ("m", "rule", "c", 51, "")], "model string, check string, column string, failures long, status string")
    found = judge(report, {"rule": Limits("warn", 60), ("m", "rule", "c"): Limits("warn", 50), ("m", "unique", "b"): Limits("error", 0, 49)}).collect()
    assert [(r.severity, r.status) for r in found] == [("error", "pass"), ("error", "error"), ("error", "error"), ("warn", "pass"), ("warn", "warn")]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_missing_and_stale_rows_are_listed_and_mended(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    wh = ingest.relational_warehouse(spark, source_dir, "reconcile-test")
    before = [tuple(r) for r in wh.cursors().collect()]
    want = []
    for spec in schemas.RELATIONAL_LOADS:
        names = spec.column_names
        raw = {r[spec.keys[0]]: tuple(normal(r[c]) for c in names) for r in wh.read(spec.raw, spec.raw_schema).collect()}
        newest = {}
        for r in read_table(spark, source_dir, spec.source).orderBy("extracted_at").collect():
            newest[r[spec.keys[0]]] = tuple(normal(r[c]) for c in names)
        want += [(spec.cursor_name, key, "stale" if key in raw else "missing") for key, row in newest.items() if raw.get(key) != row]
    assert want and sorted(map(tuple, reconcile(wh, source_dir).collect())) == sorted(want)
    assert reconcile(wh, source_dir).count() == 0
    assert [tuple(r) for r in wh.cursors().collect()] == before


def test_weather_is_asked_for_again_until_it_is_there(spark, small_dir):
    orders, locations = read_table(spark, small_dir, "shop_orders"), read_table(spark, small_dir, "locations")
    archive = saved_hours(read_table(spark, small_dir, "weather_payloads")).cache()
    wh = Warehouse.fresh(spark, "requested", read_table(spark, small_dir, "load_cursors"))
    cursor = int(wh.cursor(schemas.WEATHER_CURSOR))
    span = orders.where(F.col("order_id") >= cursor).agg(F.to_date(F.min("order_date")), F.to_date(F.max("order_date")), F.max("order_id")).first()
    cities = [r.city for r in locations.select("city").distinct().collect()]
    early = archive.where("timestamp < '2026-03-01'")
    load_requested_weather(wh, orders, locations, early)

    def raw():
        return as_multiset([tuple(r) for r in wh.read(ingest.WEATHER, schemas.RAW_WEATHER).drop("_ingested_at").collect()])

    def wanted(hours):
        return as_multiset([tuple(r) for r in hours.where(F.col("location").isin(cities) & F.to_date("timestamp").between(span[0], span[1])).collect()])

    assert raw() == wanted(early) and wh.cursor(schemas.WEATHER_CURSOR) == str(max(span[2], cursor))
    assert wh.read(UNANSWERED).agg(F.max("last_day")).first()[0] == span[1]
    load_requested_weather(wh, orders, locations, archive)
    assert raw() == wanted(archive)
    answered = {(r.location, r.timestamp.date()) for r in wh.read(ingest.WEATHER, schemas.RAW_WEATHER).collect()}
    days = {r.location: set() for r in wh.read(UNANSWERED).select("location").distinct().collect()}
    for r in wh.read(UNANSWERED).collect():
        days[r.location] |= {r.first_day + timedelta(i) for i in range((r.last_day - r.first_day).days + 1)}
    every = {span[0] + timedelta(i) for i in range((span[1] - span[0]).days + 1)}
    assert all(days.get(city, set()) == {day for day in every if (city, day) not in answered} for city in cities)


def test_without_orders_no_weather_is_asked_for(spark, small_dir):
    wh = Warehouse.fresh(spark, "no-orders")
    orders = read_table(spark, small_dir, "shop_orders").where("false")
    archive = spark.createDataFrame([("x", datetime(2026, 1, 1), 1.0, 1.0, 1.0, 1.0)], "location string, timestamp timestamp, temperature_2m double, relative_humidity_2m double, precipitation double, wind_speed_10m double")
    assert not load_requested_weather(wh, orders, read_table(spark, small_dir, "locations"), archive).loaded
    assert not wh.store.exists(ingest.WEATHER) and not wh.store.exists(UNANSWERED)
