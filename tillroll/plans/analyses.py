"""Delivery times, baskets, customer accounts and order forecasts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.components import components
from tillroll.plans import reports
from tillroll.session import stored
from tillroll.sources.shop import read_table

#: Statuses that an order counts under once any of its rows had them.
OUTCOMES = ("delivered", "cancelled", "returned")
#: A forecast rests on so many weeks before its first day.
WEEKS = 8
#: Orders of all stores are taken to grow or shrink by at most this share a week.
WEEKLY_GROWTH = 0.05


def _quantiles(values: DataFrame, keys: list[str], value: str, width: float, tenths: dict[str, int]) -> DataFrame:
    """Exact quantiles of each group: the smallest value that so many tenths of the group don't exceed.

    Values are counted in bins of ``width`` first. Only the bin that holds a
    quantile is sorted, so a group may be larger than any task can hold.
    """
    binned = values.withColumn("bin", F.floor(F.col(value) / width))
    line = Window.partitionBy(*keys).orderBy("bin")
    counts = binned.groupBy(*keys, "bin").agg(F.count("*").alias("rows"))
    counts = counts.withColumns({"upto": F.sum("rows").over(line), "all_rows": F.sum("rows").over(Window.partitionBy(*keys))})
    # Place of each quantile within its bin; null in all other bins.
    rank = {name: F.ceil(F.col("all_rows") * share / 10) - (F.col("upto") - F.col("rows")) for name, share in tenths.items()}
    bins = counts.select(*keys, "bin", *[F.when(place.between(1, F.col("rows")), place).alias(f"{name}_at") for name, place in rank.items()])
    bins = bins.where(F.coalesce(*[f"{name}_at" for name in tenths]).isNotNull())
    found = binned.join(bins, [*keys, "bin"]).withColumn("place", F.row_number().over(Window.partitionBy(*keys, "bin").orderBy(value)))
    return found.groupBy(*keys).agg(*[F.max(F.when(F.col("place") == F.col(f"{name}_at"), F.col(value))).alias(name) for name in tenths])


def delivery_report(extracts: DataFrame) -> DataFrame:
    """How long orders take to arrive, and how many are cancelled or returned, by store and month.

    ``extracts`` holds one row for each time that an order was received. The
    newest row gives the order's store and date; its first delivered row says
    when it arrived. Orders that arrived before they were placed have no time.
    """
    status = F.lower(F.trim("status"))
    newest = F.max(F.struct("extracted_at", "store_id", "order_date")).alias("newest")
    had = [F.coalesce(F.bool_or(status == name), F.lit(False)).cast("long").alias(name) for name in OUTCOMES]
    orders = extracts.groupBy("order_id").agg(newest, *had, F.min(F.when(status == "delivered", F.col("updated_at"))).alias("arrived"))
    days = (F.unix_micros("arrived") - F.unix_micros("newest.order_date")) / F.lit(86_400_000_000.0)
    orders = orders.select(F.col("newest.store_id").alias("store_id"), F.trunc("newest.order_date", "month").alias("month"), *OUTCOMES, days.alias("days"))
    keys = ["store_id", "month"]
    counts = orders.groupBy(*keys).agg(F.count("*").alias("orders"), *[F.sum(name).alias(name) for name in OUTCOMES])
    times = _quantiles(orders.where("days >= 0"), keys, "days", 1 / 24, {"median_days": 5, "p90_days": 9})
    return counts.join(times, keys, "left").select(*keys, "orders", *OUTCOMES, "median_days", "p90_days")


def delivery_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery times of all orders by store and month."""
    return delivery_report(read_table(spark, source_dir, "shop_orders"))


def account_groups(accounts: DataFrame) -> DataFrame:
    """Customer accounts that belong together because they once had the same email address.

    Case and outer spaces of an address don't count; missing and blank ones
    link nobody. Each account is linked to the smallest one with its address,
    so an address that many share costs no pairs.
    """
    owners = accounts.select("customer_id", F.lower(F.trim("email")).alias("email")).where("email <> ''").distinct()
    first = owners.groupBy("email").agg(F.min("customer_id").alias("first"), F.count("*").alias("owners")).where("owners > 1")
    links = owners.join(first, "email").select(F.col("customer_id").alias("a"), F.col("first").alias("b"))
    groups = components(links).withColumnRenamed("node", "customer_id")
    grouped = accounts.select("customer_id").distinct().join(groups, "customer_id", "left")
    grouped = grouped.select("customer_id", F.coalesce("component", "customer_id").alias("group_id"))
    sizes = grouped.groupBy("group_id").agg(F.count("*").alias("accounts"))
    return grouped.join(sizes, "group_id").select("customer_id", "group_id", "accounts")


def match_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of customer accounts, over every address that an account ever had."""
    return account_groups(read_table(spark, source_dir, "shop_customers"))


def product_pairs(baskets: DataFrame) -> DataFrame:
    """Products bought in the same orders, and how much more often than by chance.

    ``baskets`` has an ``order_id`` and a ``product_id`` for each item sold.
    """
    held = stored(baskets.select("order_id", "product_id").distinct())
    each = held.groupBy("product_id").agg(F.count("*").alias("orders"))
    both = held.withColumnRenamed("product_id", "product_a").join(held.withColumnRenamed("product_id", "product_b"), "order_id")
    pairs = both.where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    for side in "ab":
        pairs = pairs.join(each.toDF(f"product_{side}", f"orders_{side}"), f"product_{side}")
    all_orders = held.agg(F.countDistinct("order_id").cast("double")).scalar()
    lift = F.col("orders_together") * all_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every pair of products that an order of the sales fact holds together."""
    marts = reports.report_marts(spark, source_dir)
    products = marts["dim_products"].select("product_key", "product_id")
    return product_pairs(marts["fct_orders"].join(products, "product_key"))


def forecast(sales: DataFrame, first_day: date, days: int) -> DataFrame:
    """Expected orders of each store and day, from the weeks before ``first_day``.

    ``sales`` has a ``store_id``, ``order_id`` and ``order_date`` for each item
    sold; those from ``first_day`` on are not read. A store's daily mean is
    multiplied by the weekday's share and by the growth of all stores since
    the middle of those weeks, since single stores have too few orders to tell
    either. A store without recent orders is expected to get none.
    """
    day, start = F.to_date("order_date"), first_day - timedelta(weeks=WEEKS)
    daily = stored(sales.where(day < F.lit(first_day)).groupBy("store_id", day.alias("day")).agg(F.countDistinct("order_id").alias("orders")))
    recent = daily.where(F.col("day") >= F.lit(start))
    later = F.col("day") >= F.lit(start + timedelta(weeks=WEEKS / 2))
    change = F.try_divide(F.sum(F.when(later, F.col("orders"))), F.sum(F.when(~later, F.col("orders"))))
    weekly = F.least(F.greatest(F.pow(F.coalesce(change, F.lit(1)), F.lit(2 / WEEKS)), F.lit(1 - WEEKLY_GROWTH)), F.lit(1 + WEEKLY_GROWTH))
    growth = recent.agg(weekly).scalar()
    shares = recent.groupBy(F.weekday("day").alias("weekday")).agg(F.sum("orders").alias("orders"))
    shares = shares.select("weekday", (F.col("orders") * 7 / F.sum("orders").over(Window.partitionBy())).alias("share"))
    # A new store's mean is taken over the days since its first order, a week at least.
    known = F.greatest(F.lit(7), F.least(F.lit(7 * WEEKS), F.date_diff(F.lit(first_day), F.min("day"))))
    stores = daily.groupBy("store_id").agg((F.sum(F.when(F.col("day") >= F.lit(start), F.col("orders"))) / known).alias("mean"))
    ahead = F.sequence(F.lit(first_day), F.lit(first_day + timedelta(days=days - 1)))
    coming = stores.select("store_id", "mean", F.explode(ahead).alias("day")).withColumn("weekday", F.weekday("day"))
    weeks = F.date_diff("day", F.lit(first_day)) / 7 + WEEKS / 2
    expected = F.coalesce(F.col("mean") * F.col("share") * F.pow(growth, weeks), F.lit(0.0))
    return coming.join(F.broadcast(shares), "weekday", "left").select("store_id", "day", expected.alias("expected_orders"))


def forecast_store_orders(spark: SparkSession, source_dir: str, first_day: date = date(2026, 10, 1), days: int = 28) -> DataFrame:
    """Orders that each store can expect in the coming weeks."""
    return forecast(reports.sales_by_store(reports.report_marts(spark, source_dir)), first_day, days)
