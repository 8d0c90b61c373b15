"""Each check finds planted violations; the suite reports all 137 checks."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from tillroll import schemas
from tillroll.operators import quality
from tillroll.plans import refresh


def test_generic_checks(spark):
    df = spark.createDataFrame(
        [(1, "a@x", 5), (2, "A@x", 0), (3, "a@x", None), (4, None, 101), (5, "", 100)], "id long, email string, h long"
    )
    assert [r.id for r in quality.check_not_null(df, "email").collect()] == [4]
    assert [tuple(r) for r in quality.check_unique(df, "email").collect()] == [("a@x", 2)]
    bad = quality.check_accepted_values(df, "email", ["a@x"]).collect()
    assert sorted(tuple(r) for r in bad) == [("", 1), ("A@x", 1)]
    assert sorted(r.id for r in quality.check_accepted_range(df, "h", 0, 100).collect()) == [4]
    assert sorted(r.id for r in quality.check_accepted_range(df, "h", 1).collect()) == [2]
    parent = spark.createDataFrame([(1,), (1,), (2,)], "id long")
    child = spark.createDataFrame([(1, 1), (2, 3), (3, None), (4, 2)], "cid long, id long")
    assert [r.cid for r in quality.check_relationships(child, "id", parent, "id").collect()] == [2]


CAMPAIGN = "campaign_key long, campaign_id long, campaign_name string, channel string, location_key long, " \
           "start_date date, end_date date, budget decimal(18,2), spend decimal(18,2)"


def test_campaign_rules(spark):
    d = date(2026, 1, 1)
    rows = [
        (1, 1, "n", "TV", 1, d, date(2026, 4, 1), Decimal("10"), Decimal("10")),    # 90 days, spend = budget
        (2, 2, "n", "TV", 1, d, date(2026, 4, 2), Decimal("0"), Decimal("1")),     # 91 days, zero budget spent
        (3, 3, "n", "TV", 1, date(2026, 2, 1), d, Decimal("5"), Decimal("1")),     # backwards
        (4, 4, "n", "TV", 1, d, d, Decimal("5"), Decimal("1")),                    # one day
    ]
    dims = spark.createDataFrame(rows, CAMPAIGN)
    assert [r.campaign_id for r in quality.check_campaign_dates(dims).collect()] == [3]
    assert [r.campaign_id for r in quality.check_campaign_budget(dims).collect()] == [2]
    assert [r.campaign_id for r in quality.check_campaign_duration(dims).collect()] == [2]


def test_order_rules(spark):
    t = datetime(2026, 5, 1, 12)
    fact = spark.createDataFrame([(1, 10, t), (1, 10, t), (2, 11, datetime(2031, 1, 1)), (3, 12, t)],
                                 "order_id long, customer_key long, order_date timestamp")
    customers = spark.createDataFrame([(10, datetime(2026, 6, 1)), (11, None), (12, datetime(2026, 5, 1, 12))],
                                      "customer_key long, created_at timestamp")
    assert quality.check_order_before_signup(fact, customers).count() == 2
    assert [r.order_id for r in quality.check_future_orders(fact, datetime(2026, 5, 1, 12)).collect()] == [2]
    assert [r.order_id for r in quality.check_future_orders(fact).collect()] == [2]


def test_price_outliers(spark):
    prices = [Decimal("10.00")] * 40 + [Decimal("0"), Decimal("-50.00"), None, Decimal("11.00"), Decimal("12.00")]
    prices += [Decimal("1000.00"), Decimal("60.00")]
    rows = [(i, i, "p", "c", p, None) for i, p in enumerate(prices)]
    dims = spark.createDataFrame(rows, "product_key long, product_id long, product_name string, category string, "
                                       "unit_price decimal(18,2), created_at timestamp")
    stats = quality.price_stats(dims).collect()[0]
    positive = [float(p) for p in prices if p is not None and p > 0]
    mean = sum(positive) / len(positive)
    sd = (sum((p - mean) ** 2 for p in positive) / (len(positive) - 1)) ** 0.5
    assert stats.avg_price == pytest.approx(mean) and stats.stddev_price == pytest.approx(sd)
    out = quality.check_price_outliers(dims).collect()
    assert [r.product_id for r in out] == [45]
    assert out[0].severity == "SEVERE" and out[0].z_score == round((1000 - mean) / sd, 2)
    flat = spark.createDataFrame([(1, 1, "p", "c", Decimal("5.00"), None)] * 3, dims.schema)
    assert quality.check_price_outliers(flat).count() == 0


def test_report_has_every_check_once(spark, small_dir):
    report = refresh.quality_report(spark, small_dir, datetime(2026, 6, 1))
    rows = report.collect()
    assert len(rows) == 137
    assert len({(r.model, r.check, r.column) for r in rows}) == 137
    by = {(r.model, r.check, r.column): r for r in rows}
    outliers = by[("dim_products", "check_price_outliers", None)]
    assert outliers.status in ("pass", "warn")
    for r in rows:
        assert r.status == ("pass" if r.failures == 0 else ("warn" if r.check == "check_price_outliers" else "error"))
    assert by[("stg_orders", "not_null", "customer_id")].failures > 0
    assert by[("fct_orders", "check_future_orders", None)].failures > 0


def test_report_equals_each_check_run_on_its_own(spark, small_dir):
    from pyspark.sql import functions as F

    from tillroll.plans.staging import staging_models

    as_of = datetime(2026, 6, 1)
    wh = refresh.loaded_warehouse(spark, small_dir, "suite-check")
    locations = spark.read.parquet(f"{small_dir}/locations.parquet")
    built = refresh.build_marts(wh, locations)
    report = {(r.model, r.check, r.column): r.failures for r in refresh.quality_suite(wh, locations, built, as_of).collect()}
    models = dict(staging_models(wh, locations, register=False))
    models.update(built)
    cities = [r[0] for r in locations.select("city").where(F.col("city").isNotNull()).distinct().collect()]
    lists = {"cities": cities, "channels": quality.CHANNELS}
    for model, checks in quality.DECLARED_CHECKS.items():
        df = models[model]
        for column, check, arg in checks:
            if check == "not_null":
                n = quality.check_not_null(df, column).count()
            elif check == "unique":
                n = quality.check_unique(df, column).count()
            elif check == "accepted_values":
                n = quality.check_accepted_values(df, column, lists[arg]).count()
            elif check == "accepted_range":
                n = quality.check_accepted_range(df, column, *arg).count()
            else:
                parent, field = arg
                n = quality.check_relationships(df, column, models[parent], field).count()
            assert report[(model, check, column)] == n, (model, check, column)
    rules = {
        "check_campaign_dates": quality.check_campaign_dates(models["dim_campaigns"]),
        "check_campaign_budget": quality.check_campaign_budget(models["dim_campaigns"]),
        "check_campaign_duration": quality.check_campaign_duration(models["dim_campaigns"]),
        "check_order_before_signup": quality.check_order_before_signup(models["fct_orders"], models["dim_customers"]),
        "check_future_orders": quality.check_future_orders(models["fct_orders"], as_of),
        "check_price_outliers": quality.check_price_outliers(models["dim_products"]),
    }
    for name, model, _ in quality.RULES:
        assert report[(model, name, None)] == rules[name].count(), name


def test_the_suite_counts_values_for_lists_and_rows_for_orphans(spark):
    from tillroll.operators.quality import run_suite

    child = spark.createDataFrame([(1, 7, "a"), (1, 8, "b"), (2, 8, "b"), (None, None, None), (None, 9, "c"), (3, 9, "c")], "id long, parent long, city string")
    checks = {"child": [("id", "unique", None), ("city", "unique", None), ("city", "accepted_values", "cities"), ("parent", "relationships", ("parent", "key"))], "parent": [("key", "unique", None)]}
    models = {"child": child, "parent": spark.createDataFrame([(7,), (None,)], "key long")}
    found = {(r.model, r.check, r.column): r.failures for r in run_suite(spark, models, ["a", "c"], checks=checks).collect()}
    assert found == {("child", "unique", "id"): 1, ("child", "unique", "city"): 2, ("child", "accepted_values", "city"): 1, ("child", "relationships", "parent"): 4, ("parent", "unique", "key"): 0}
