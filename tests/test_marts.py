"""Calendar, surrogate keys and the city joins of the dimensions."""

from __future__ import annotations

from datetime import date, datetime

from tillroll import schemas
from tillroll.functions.calendar import dim_date
from tillroll.functions.keys import surrogate_key
from tillroll.plans import marts


def test_calendar_columns(spark):
    rows = dim_date(spark).orderBy("date_day").collect()
    assert len(rows) == 365
    for r in rows:
        d = r.date_day
        assert r.date_key == int(d.strftime("%Y%m%d"))
        assert r.week_of_year == int(d.strftime("%U"))
        assert r.day_of_week == (d.isoweekday() % 7) + 1
        assert r.month_name == d.strftime("%B") and r.day_name == d.strftime("%A")
        assert r.is_weekend == (d.isoweekday() in (6, 7))
        assert r.is_working_day == (d.isoweekday() != 1)
        assert r.quarter == (d.month - 1) // 3 + 1


def test_calendar_bounds_are_parameters(spark):
    days = dim_date(spark, date(1995, 1, 1), date(2001, 12, 31))
    assert days.count() == (date(2001, 12, 31) - date(1995, 1, 1)).days + 1
    assert dim_date(spark, date(2026, 1, 2), date(2026, 1, 1)).count() == 0


def test_keys_are_stable_distinct_and_null_safe(spark):
    df = spark.createDataFrame([(1,), (2,), (1,), (None,), (68719476736,)], "id long")
    keys = [r.k for r in df.select(surrogate_key("id").alias("k")).collect()]
    assert keys[0] == keys[2] and keys[0] != keys[1] and keys[3] is None
    text = spark.createDataFrame([("1",)], "id string").select(surrogate_key("id").alias("k")).collect()[0].k
    assert text == keys[0]
    assert len(set(spark.range(0, 200000).select(surrogate_key("id").alias("k")).distinct().collect())) == 200000


LOCATIONS = [("Stavograd", "D", 1, None, 1.0, 1.0), ("Velimor", "D", 2, None, 2.0, 2.0), ("Velimor", "D", 2, None, 2.0, 2.0)]


def test_store_join_is_left_and_campaign_join_is_inner(spark):
    loc = marts.dim_location(spark.createDataFrame(LOCATIONS, schemas.LOCATIONS))
    stores = spark.createDataFrame(
        [(1, "a", "Stavograd", "D", date(2020, 1, 1), datetime(2026, 1, 1)),
         (2, "b", "stavograd", "D", None, datetime(2026, 1, 1)),
         (3, "c", None, "D", None, datetime(2026, 1, 1)),
         (4, "d", "Velimor", "D", None, datetime(2026, 1, 1))],
        schemas.STORES.raw_schema,
    )
    got = marts.dim_stores(stores, loc).collect()
    assert sorted((r.store_id, r.location_key is None) for r in got) == [(1, False), (2, True), (3, True), (4, False), (4, False)]
    campaigns = spark.createDataFrame(
        [(1, "n", "TV", "Stavograd", date(2026, 1, 1), date(2026, 1, 2), None, None, None),
         (2, "n", "TV", "Stavgrad", date(2026, 1, 1), date(2026, 1, 2), None, None, None)],
        schemas.RAW_CAMPAIGNS,
    )
    assert [r.campaign_id for r in marts.dim_campaigns(campaigns, loc).collect()] == [1]


def test_sales_fact_drops_orphans_and_multiplies_exactly(spark):
    from decimal import Decimal

    ts = datetime(2026, 3, 1, 23, 30)
    orders = spark.createDataFrame(
        [(1, 10, 100, ts, "x", ts, ts), (2, 11, 100, ts, "x", ts, ts), (3, 10, 100, datetime(2025, 12, 31), "x", ts, ts)],
        schemas.ORDERS.raw_schema,
    )
    items = spark.createDataFrame(
        [(1, 1, 7, 3, Decimal("19.99"), ts), (2, 1, 8, 1, Decimal("1.00"), ts), (3, 2, 7, 1, Decimal("2.00"), ts),
         (4, 3, 7, 1, Decimal("2.00"), ts), (5, 1, 7, None, Decimal("2.00"), ts)],
        schemas.ORDER_ITEMS.raw_schema,
    )
    customers = marts.dim_customers(spark.createDataFrame([(10, "a", "b", "e", "c", "k", ts, ts)], schemas.CUSTOMERS.raw_schema))
    products = marts.dim_products(spark.createDataFrame([(7, "p", "c", Decimal("5.00"), ts, ts)], schemas.PRODUCTS.raw_schema))
    loc = marts.dim_location(spark.createDataFrame(LOCATIONS, schemas.LOCATIONS))
    stores = marts.dim_stores(
        spark.createDataFrame([(100, "s", "Velimor", "D", None, ts)], schemas.STORES.raw_schema), loc
    )
    fact = marts.fct_orders(items, orders, customers, products, stores, marts.dim_date(spark)).collect()
    assert sorted((r.order_item_id, r.sales_amount) for r in fact if r.order_item_id == 1) == [
        (1, Decimal("59.97")), (1, Decimal("59.97"))]
    assert sorted({r.order_item_id for r in fact}) == [1, 5]
    assert [r.sales_amount for r in fact if r.order_item_id == 5] == [None, None]
    assert {r.date_key for r in fact} == {20260301}
