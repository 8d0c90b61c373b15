"""Reports over the star schema against plain versions."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.oracle import as_multiset
from tillroll.plans import reports
from tillroll.sources.shop import read_table


@pytest.fixture(scope="module")
def marts(spark, small_dir):
    return reports.report_marts(spark, small_dir, campaigns=True, weather=True)


@pytest.fixture(autouse=True)
def built_once(monkeypatch, marts):
    monkeypatch.setattr(reports, "report_marts", lambda *args, **kwargs: marts)


@pytest.fixture(scope="module")
def sold(marts):
    """Sales as plain rows, with the store and the product."""
    stores = {r.store_key: r for r in marts["dim_stores"].collect()}
    products = {r.product_key: r for r in marts["dim_products"].collect()}
    return [(r, stores[r.store_key], products[r.product_key]) for r in marts["sales"].collect()]


def plain_versions(spark, source_dir):
    versions, last = defaultdict(list), {}
    for r in read_table(spark, source_dir, "shop_products").orderBy("extracted_at").collect():
        values = (r.product_name, r.category, r.unit_price, r.created_at)
        if last.get(r.product_id, ()) != values:
            versions[r.product_id].append((r.extracted_at, values))
        last[r.product_id] = values
    return versions


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_product_history(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    want = []
    for product, own in plain_versions(spark, source_dir).items():
        ends = [start for start, _ in own[1:]] + [None]
        want += [(product, *values, start, end, end is None) for (start, values), end in zip(own, ends)]
    assert as_multiset(map(tuple, reports.product_history(spark, source_dir).collect())) == as_multiset(want)


def test_sales_at_list_price(spark, small_dir, sold):
    versions, want = plain_versions(spark, small_dir), []
    for r, _, product in sold:
        prices = [values[2] for start, values in versions[product.product_id] if start <= r.order_date]
        price = prices[-1] if prices else None
        discount = None if None in (price, r.unit_price, r.quantity) else (price - r.unit_price) * r.quantity
        want.append((r.order_item_id, r.order_id, product.product_id, r.order_date, r.quantity, r.unit_price, price, discount))
    found = reports.sales_at_list_price(spark, small_dir)
    assert dict(found.dtypes)["discount"] == "decimal(38,2)"
    assert as_multiset(map(tuple, found.collect())) == as_multiset(want) and any(row[6] is not None for row in want)


def test_monthly_sales(spark, small_dir, sold):
    groups = defaultdict(list)
    for r, store, product in sold:
        groups[r.order_date.date().replace(day=1), store.store_id, product.category].append((r, store))
    want = [
        (*key, own[0][1].store_name, len({r.order_id for r, _ in own}), len(own), sum(r.quantity for r, _ in own if r.quantity is not None), sum((r.sales_amount for r, _ in own if r.sales_amount is not None), Decimal(0)))
        for key, own in groups.items()
    ]
    found = reports.fct_orders_monthly(spark, small_dir).withColumns({name: F.coalesce(name, F.lit(0)) for name in ("quantity", "sales_amount")})
    assert as_multiset(map(tuple, found.collect())) == as_multiset(want)


def test_sales_of_campaigns(spark, small_dir, marts, sold):
    campaigns = {r.campaign_id: r for r in marts["dim_campaigns"].collect()}
    for r in reports.campaign_sales(spark, small_dir).collect():
        campaign = campaigns[r.campaign_id]
        own = [sale for sale, store, _ in sold if store.location_key == campaign.location_key and campaign.start_date <= sale.order_date.date() <= campaign.end_date]
        amount = sum((sale.sales_amount for sale in own if sale.sales_amount is not None), Decimal(0))
        assert (r.orders, r.sales_amount) == (len({sale.order_id for sale in own}), amount)


def test_campaigns_are_not_multiplied_by_their_days(spark, small_dir):
    plan = reports.campaign_sales(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan


def test_retention(spark, small_dir, sold):
    months = defaultdict(lambda: defaultdict(Decimal))
    for r, *_ in sold:
        months[r.customer_key][r.order_date.year * 12 + r.order_date.month] += r.sales_amount or 0
    groups, sizes = defaultdict(list), defaultdict(int)
    for own in months.values():
        sizes[min(own)] += 1
        for month, amount in own.items():
            groups[min(own), month - min(own)].append(amount)
    found = {(r.cohort_month.year * 12 + r.cohort_month.month, r.months_since): (r.cohort_size, r.customers, r.sales_amount or 0) for r in reports.customer_retention(spark, small_dir).collect()}
    assert found == {key: (sizes[key[0]], len(own), sum(own)) for key, own in groups.items()}


def test_sales_beside_the_weather(spark, small_dir, marts, sold):
    cities = {r.location_key: r.city for r in marts["dim_location"].collect()}
    hours, groups = defaultdict(dict), defaultdict(list)
    for r in marts["fct_weather"].collect():
        hours[cities[r.location_key], r.timestamp.date()][r.timestamp] = r
    for r, store, _ in sold:
        if store.location_key in cities:
            groups[cities[store.location_key], r.order_date.date()].append(r)
    found = {(r.city, r.day): r for r in reports.sales_by_weather(spark, small_dir).collect()}
    assert found.keys() == groups.keys()
    for key, own in groups.items():
        weather, r = hours[key].values(), found[key]
        warm = [h.temperature_2m for h in weather if h.temperature_2m is not None]
        assert (r.orders, r.weather_hours) == (len({sale.order_id for sale in own}), len(weather))
        assert r.avg_temperature == (pytest.approx(sum(warm) / len(warm)) if warm else None)
