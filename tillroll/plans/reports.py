"""Reports over the star schema, and the history of product prices.

The sales fact repeats an item when its store's city is listed twice in the
locations; every report counts each order item once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.keys import surrogate_key
from tillroll.plans.ingest import load_campaigns, load_relational, load_weather
from tillroll.plans.refresh import build_marts
from tillroll.plans.warehouse import Warehouse
from tillroll.sources.shop import read_table


def report_marts(spark: SparkSession, source_dir: str, campaigns: bool = False, weather: bool = False) -> dict[str, DataFrame]:
    """The marts over freshly loaded raw tables, with ``sales``: the fact with each item once."""
    wh = Warehouse.fresh(spark, "report", read_table(spark, source_dir, "load_cursors"))
    load_relational(wh, source_dir)
    if campaigns:
        load_campaigns(wh, read_table(spark, source_dir, "campaign_lines"))
    if weather:
        load_weather(wh, read_table(spark, source_dir, "weather_payloads"), read_table(spark, source_dir, "shop_orders"))
    marts = build_marts(wh, read_table(spark, source_dir, "locations"))
    return marts | {"sales": marts["fct_orders"].dropDuplicates(["order_item_id"])}


def _stores(marts: dict[str, DataFrame]) -> DataFrame:
    """One row per store; a city listed twice gives a store two equal location keys."""
    return marts["dim_stores"].select("store_id", "store_key", "store_name", "location_key").dropDuplicates(["store_id"])


def sales_by_store(marts: dict[str, DataFrame]) -> DataFrame:
    """The sales fact with each row's ``store_id``."""
    return marts["fct_orders"].join(_stores(marts), "store_key")


def fct_orders_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by month, store and product category."""
    marts = report_marts(spark, source_dir)
    products = marts["dim_products"].select("product_key", "category")
    return (
        marts["sales"].join(_stores(marts), "store_key").join(products, "product_key")
        .groupBy(F.trunc("order_date", "month").alias("month"), "store_id", "category")
        .agg(
            F.first("store_name").alias("store_name"), F.countDistinct("order_id").alias("orders"), F.count("*").alias("items"),
            F.sum("quantity").alias("quantity"), F.sum("sales_amount").cast("decimal(38,2)").alias("sales_amount"),
        )
    )


def campaign_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each campaign's spend beside the sales of its city's stores while it ran.

    Sales are summed by city and day first, and the days of a city are gathered
    into one list, no longer than the calendar. So a campaign meets one row and
    adds up its days there. An order has one day and one store, so its days add
    up.
    """
    marts = report_marts(spark, source_dir, campaigns=True)
    daily = (
        marts["sales"].join(_stores(marts).where("location_key IS NOT NULL"), "store_key")
        .groupBy("location_key", F.to_date("order_date").alias("day"))
        .agg(F.countDistinct("order_id").alias("orders"), F.sum("sales_amount").alias("sales"))
    )
    cities = daily.groupBy("location_key").agg(F.collect_list(F.struct("day", "orders", "sales")).alias("days"))
    campaigns = marts["dim_campaigns"].dropDuplicates(["campaign_id"]).join(cities, "location_key", "left")
    running = F.filter("days", lambda sold: sold["day"].between(F.col("start_date"), F.col("end_date")))

    def total(column: str, kind: str) -> Column:
        added = F.aggregate("running", F.lit(0).cast(kind), lambda so_far, sold: (so_far + F.coalesce(sold[column], F.lit(0))).cast(kind))
        return F.coalesce(added, F.lit(0)).cast(kind)

    amount = total("sales", "decimal(38,2)")
    return campaigns.withColumn("running", running).select(
        "campaign_id", "campaign_name", "channel", "spend", total("orders", "long").alias("orders"), amount.alias("sales_amount"),
        F.when(F.col("spend") != 0, amount.cast("double") / F.col("spend").cast("double")).alias("sales_per_spend"),
    )


def sales_by_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily sales of each city's stores beside that day's weather there."""
    marts = report_marts(spark, source_dir, weather=True)
    cities = marts["dim_location"].select("location_key", "city").dropDuplicates(["location_key"])
    sales = (
        marts["sales"].join(_stores(marts), "store_key").groupBy("location_key", F.to_date("order_date").alias("day"))
        .agg(F.countDistinct("order_id").alias("orders"), F.sum("sales_amount").cast("decimal(38,2)").alias("sales_amount"))
    )
    weather = (
        marts["fct_weather"].dropDuplicates(["location_key", "timestamp"]).groupBy("location_key", F.to_date("timestamp").alias("day"))
        .agg(F.count("*").alias("weather_hours"), F.avg("temperature_2m").alias("avg_temperature"), F.sum("precipitation").alias("precipitation"))
    )
    joined = sales.join(cities, "location_key").join(weather, ["location_key", "day"], "left")
    return joined.select("city", "day", "orders", "sales_amount", F.coalesce("weather_hours", F.lit(0)).alias("weather_hours"), "avg_temperature", "precipitation")


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers of each first-order month who buy again in later months."""
    sales = report_marts(spark, source_dir)["sales"]
    monthly = sales.groupBy("customer_key", F.trunc("order_date", "month").alias("month")).agg(F.sum("sales_amount").alias("sales"))
    first = monthly.groupBy("customer_key").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    later = F.round(F.months_between("month", "cohort_month")).cast("long")
    return (
        monthly.join(first, "customer_key").groupBy("cohort_month", later.alias("months_since"))
        .agg(F.count("*").alias("customers"), F.sum("sales").cast("decimal(38,2)").alias("sales_amount"))
        .join(sizes, "cohort_month").select("cohort_month", "months_since", "cohort_size", "customers", "sales_amount")
    )


def product_versions(extracts: DataFrame) -> DataFrame:
    """Every version of a product, with its period of validity, from product extracts."""
    values = ["product_name", "category", "unit_price", "created_at"]
    line = Window.partitionBy("product_id").orderBy("extracted_at")
    row = F.struct(*values)
    changed = extracts.dropDuplicates(["product_id", "extracted_at"]).withColumn("same", F.lag(row).over(line).eqNullSafe(row)).where("NOT same")
    ends = F.lead("extracted_at").over(line)
    return changed.select("product_id", *values, F.col("extracted_at").alias("valid_from"), ends.alias("valid_to"), ends.isNull().alias("is_current"))


def product_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored history of product names, categories and list prices."""
    wh = Warehouse.fresh(spark, "product-history")
    wh.store.replace("product_history", product_versions(read_table(spark, source_dir, "shop_products")))
    return wh.read("product_history")


def at_list_price(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Each sale beside its product's list price at the time of the order.

    A product's versions are gathered into one short list first, so a sale
    meets one row and picks its version there, also if a tenth of all sales
    are of one product.
    """
    line = F.array_sort(F.collect_list(F.struct("valid_from", F.col("unit_price").alias("price"))))
    lists = versions.groupBy("product_id").agg(line.alias("line")).withColumn("product_key", surrogate_key("product_id"))
    known = F.filter("line", lambda version: version["valid_from"] <= F.col("order_date"))
    priced = sales.join(lists, "product_key", "left").withColumn("list_price", F.try_element_at(known, F.lit(-1))["price"])
    discount = ((F.col("list_price") - F.col("unit_price")) * F.col("quantity")).cast("decimal(38,2)")
    return priced.select("order_item_id", "order_id", "product_id", "order_date", "quantity", "unit_price", "list_price", discount.alias("discount"))


def sales_at_list_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """The discount given on every sale, against the list price of its time."""
    return at_list_price(report_marts(spark, source_dir)["sales"], product_versions(read_table(spark, source_dir, "shop_products")))
