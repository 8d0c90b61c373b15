"""Delivery times, baskets, customer accounts and forecasts against plain versions."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import pytest

from tests.oracle import as_multiset
from tillroll.operators.components import components
from tillroll.plans import analyses, reports
from tillroll.sources.shop import read_table


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_delivery_times(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    orders = defaultdict(list)
    for r in read_table(spark, source_dir, "shop_orders").collect():
        orders[r.order_id].append(r)
    groups = defaultdict(list)
    for rows in orders.values():
        newest = max(rows, key=lambda r: r.extracted_at)
        had = {(r.status or "").strip(" ").lower() for r in rows}
        arrived = min((r.updated_at for r in rows if (r.status or "").strip(" ").lower() == "delivered"), default=None)
        days = None if arrived is None or arrived < newest.order_date else (arrived - newest.order_date) / timedelta(days=1)
        groups[newest.store_id, newest.order_date.date().replace(day=1)].append((had, days))
    found = {(r.store_id, r.month): tuple(r)[2:] for r in analyses.delivery_times(spark, source_dir).collect()}
    assert found.keys() == groups.keys()
    for key, own in groups.items():
        days = sorted(day for _, day in own if day is not None)
        counts = [sum(name in had for had, _ in own) for name in ("delivered", "cancelled", "returned")]
        assert found[key][:4] == (len(own), *counts)
        for value, tenths in zip(found[key][4:], (5, 9)):
            assert value == (pytest.approx(days[-(-len(days) * tenths // 10) - 1]) if days else None)


def test_accounts_are_linked_over_any_steps(spark):
    # Made-up addresses: 1 and 9 meet over 5; 2 and 3 have only blanks in common.
    rows = [(9, " A@x.example"), (5, "a@X.example "), (5, "b@x.example"), (1, "b@x.example"), (2, " "), (3, " "), (4, None), (4, None), (6, "á@x.example"), (1, "b@x.example")]
    found = analyses.account_groups(spark.createDataFrame(rows, "customer_id long, email string"))
    want = [(1, 1, 3), (5, 1, 3), (9, 1, 3), (2, 2, 1), (3, 3, 1), (4, 4, 1), (6, 6, 1)]
    assert as_multiset(map(tuple, found.collect())) == as_multiset(want)
    assert found.where("false").count() == 0


def test_components_of_chains_and_hubs(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    hub = [(1000, i) for i in range(1001, 1500)]
    found = components(spark.createDataFrame([*chain, *hub, (7, 7), (160, 100)], "a long, b long")).collect()
    assert dict(map(tuple, found)) == {**{i: 100 for i in range(100, 161)}, **{i: 1000 for i in range(1000, 1500)}}


def test_products_bought_together(spark):
    baskets = {1: [1, 2, 2, 3], 2: [1, 2], 3: [2], 4: [4]}
    rows = [(order, product) for order, own in baskets.items() for product in own]
    each, both = Counter(), Counter()
    for own in baskets.values():
        each.update(set(own))
        both.update(combinations(sorted(set(own)), 2))
    want = [(a, b, n, each[a], each[b], n * len(baskets) / (each[a] * each[b])) for (a, b), n in both.items()]
    table = spark.createDataFrame(rows, "order_id long, product_id long")
    assert as_multiset(map(tuple, analyses.product_pairs(table).collect())) == as_multiset(want)
    assert analyses.product_pairs(table.where("false")).count() == 0


def test_forecast_is_better_than_the_last_week_again(spark, mid_dir):
    sales = reports.sales_by_store(reports.report_marts(spark, mid_dir)).select("store_id", "order_id", "order_date")
    first_day = date(2026, 9, 1)
    orders = Counter((store, day) for store, day, _ in {(r.store_id, r.order_date.date(), r.order_id) for r in sales.collect()})
    known = analyses.forecast(sales.where("order_date < '2026-09-01'"), first_day, 28).collect()
    assert as_multiset(map(tuple, known)) == as_multiset(map(tuple, analyses.forecast(sales, first_day, 28).collect()))
    assert len(known) == 28 * len({store for store, day in orders if day < first_day})
    error = last_week = 0
    for store, day, expected in known:
        came = orders[store, day]
        before = day - timedelta(days=7 * ((day - first_day).days // 7 + 1))
        error += (expected - came) ** 2
        last_week += (orders[store, before] - came) ** 2
        assert expected >= 0
    assert error <= 0.7 * last_week


def test_forecast_without_sales(spark):
    none = spark.createDataFrame([], "store_id long, order_id long, order_date timestamp")
    assert analyses.forecast(none, date(2026, 10, 1), 28).count() == 0
