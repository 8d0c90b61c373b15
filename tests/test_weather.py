"""Weather payloads: validation, hourly rows in UTC wall-clock time, newest fetch wins."""

from __future__ import annotations

import json
from datetime import date, datetime, timezone

from tillroll import schemas
from tillroll.plans.ingest import WEATHER, WEATHER_REJECTS, load_weather
from tillroll.plans.warehouse import Warehouse
from tillroll.sources import weather

# The sample response shape of the archive service (values made up for the test).
SAMPLE = {"hourly": {"time": ["2026-08-01T00:00", "2026-08-01T01:00"],
                     "temperature_2m": [21.4, 20.9], "relative_humidity_2m": [64, 101],
                     "precipitation": [0.0, None], "wind_speed_10m": [7.2, 6.8]}}


def _payload(pid, text, fetched=datetime(2026, 8, 2, tzinfo=timezone.utc), location="Velimor"):
    return (pid, location, date(2026, 8, 1), date(2026, 8, 1), fetched, text)


def _frame(spark, rows):
    return spark.createDataFrame(rows, schemas.WEATHER_PAYLOADS)


def test_valid_payload_gives_one_row_per_hour(spark):
    rows = weather.explode_weather(_frame(spark, [_payload(1, json.dumps(SAMPLE))])).orderBy("hour_index").collect()
    assert [(r.hour_index, r.timestamp, r.relative_humidity_2m, r.precipitation) for r in rows] == [
        (0, datetime(2026, 8, 1, 0), 64.0, 0.0), (1, datetime(2026, 8, 1, 1), 101.0, None)]


def test_invalid_payloads_are_rejected_whole(spark):
    short = json.loads(json.dumps(SAMPLE))
    short["hourly"]["relative_humidity_2m"] = [64]
    missing = json.loads(json.dumps(SAMPLE))
    del missing["hourly"]["wind_speed_10m"]
    rows = [_payload(1, json.dumps(short)), _payload(2, '{"error": true, "reason": "rate limited"}'),
            _payload(3, None), _payload(4, "not json"), _payload(5, json.dumps(missing))]
    checked = weather.checked_payloads(_frame(spark, rows))
    reasons = {r.payload_id: r.reason for r in weather.rejected_payloads(checked).collect()}
    assert reasons == {1: "arrays of unequal length", 2: "no hourly object", 3: "null payload",
                       4: "no hourly object", 5: "missing hourly array"}
    assert weather.explode_hours(checked).count() == 0


def test_repeated_local_hour_keeps_the_same_timestamp(spark):
    repeated = {"hourly": {"time": ["2025-10-26T02:00", "2025-10-26T02:00", "2025-10-26T03:00"],
                           "temperature_2m": [1.0, 2.0, 3.0], "relative_humidity_2m": [1.0, 2.0, 3.0],
                           "precipitation": [0.0, 0.0, 0.0], "wind_speed_10m": [1.0, 1.0, 1.0]}}
    utc = weather.normalize_utc(_frame(spark, [_payload(7, json.dumps(repeated))])).orderBy("hour_index").collect()
    assert [r.timestamp for r in utc] == [datetime(2025, 10, 26, 2), datetime(2025, 10, 26, 2), datetime(2025, 10, 26, 3)]
    latest = weather.latest_hours(weather.explode_hours(weather.checked_payloads(_frame(spark, [_payload(7, json.dumps(repeated))]))))
    assert sorted((r.timestamp.hour, r.temperature_2m) for r in latest.collect()) == [(2, 2.0), (3, 3.0)]


def test_newest_fetch_wins_and_ties_go_to_the_larger_id(spark):
    older = json.loads(json.dumps(SAMPLE))
    newer = json.loads(json.dumps(SAMPLE))
    newer["hourly"]["temperature_2m"] = [30.0, 31.0]
    tie = json.loads(json.dumps(SAMPLE))
    tie["hourly"]["temperature_2m"] = [40.0, 41.0]
    t1, t2 = datetime(2026, 8, 2, tzinfo=timezone.utc), datetime(2026, 8, 3, tzinfo=timezone.utc)
    rows = [_payload(1, json.dumps(older), t1), _payload(2, json.dumps(newer), t2), _payload(3, json.dumps(tie), t2)]
    latest = weather.latest_hours(weather.explode_hours(weather.checked_payloads(_frame(spark, rows))))
    assert sorted(r.temperature_2m for r in latest.collect()) == [40.0, 41.0]


def test_load_reports_rejects_and_moves_the_order_cursor(spark):
    cursors = spark.createDataFrame([("raw.weather", "5", datetime(2026, 1, 1))], schemas.CURSOR_TABLE)
    wh = Warehouse.fresh(spark, "weather-load", cursors)
    orders = spark.createDataFrame([(3,), (9,), (12,)], "order_id long")
    load_weather(wh, _frame(spark, [_payload(1, json.dumps(SAMPLE)), _payload(2, None)]), orders)
    assert wh.read(WEATHER, schemas.RAW_WEATHER).count() == 2
    assert [r.payload_id for r in wh.read(WEATHER_REJECTS).collect()] == [2]
    assert wh.cursor("raw.weather") == "12"


def _stub_service(latitude, longitude, start, end):
    """A made-up archive answer: one hour per day of the span, fixed values."""
    days = (end - start).days + 1
    times = [f"{date.fromordinal(start.toordinal() + i).isoformat()}T00:00" for i in range(days)]
    return json.dumps({"hourly": {"time": times, "temperature_2m": [1.0] * days, "relative_humidity_2m": [50] * days,
                                  "precipitation": [0.0] * days, "wind_speed_10m": [2.0] * days}})


def test_fetch_covers_the_order_span_up_to_today_only(spark):
    from tillroll.plans.ingest import fetch_payloads

    cursors = spark.createDataFrame([("raw.weather", "2", datetime(2026, 1, 1))], schemas.CURSOR_TABLE)
    wh = Warehouse.fresh(spark, "weather-fetch", cursors)
    locations = spark.createDataFrame(
        [("Velimor", "D", 1, None, 42.9, 20.8), ("Velimor", "D", 1, None, 42.9, 20.8), ("Lunport", "K", 2, None, 1.0, 2.0)],
        schemas.LOCATIONS,
    )
    orders = spark.createDataFrame(
        [(1, datetime(2026, 1, 1)), (2, datetime(2026, 1, 5)), (3, datetime(2026, 3, 10)), (4, datetime(2091, 1, 1))],
        "order_id long, order_date timestamp",
    )
    saved = fetch_payloads(wh, locations, orders, _stub_service, chunk_days=31, partitions=2, until=date(2026, 3, 1))
    rows = saved.collect()
    spans = sorted((r.location, r.start_date, r.end_date) for r in rows)
    assert spans == [
        ("Lunport", date(2026, 1, 5), date(2026, 2, 4)), ("Lunport", date(2026, 2, 5), date(2026, 3, 1)),
        ("Velimor", date(2026, 1, 5), date(2026, 2, 4)), ("Velimor", date(2026, 2, 5), date(2026, 3, 1)),
    ]
    hours = weather.explode_weather(saved)
    assert hours.count() == 2 * (31 + 25)
    future_only = spark.createDataFrame([(5, datetime(2091, 1, 1))], "order_id long, order_date timestamp")
    assert fetch_payloads(wh, locations, future_only, _stub_service, until=date(2026, 3, 1)).count() == 4


def test_unreadable_hour_text_gives_a_null_time_not_a_failure(spark):
    odd = json.loads(json.dumps(SAMPLE))
    odd["hourly"]["time"] = ["2026-08-01 00:00:00", "2026-08-01T01:00"]
    rows = weather.explode_weather(_frame(spark, [_payload(9, json.dumps(odd))])).orderBy("hour_index").collect()
    assert [r.timestamp for r in rows] == [None, datetime(2026, 8, 1, 1)]
