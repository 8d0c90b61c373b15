"""The star schema: six dimensions and two facts, rebuilt in full.

Dimension keys are surrogate keys of the natural id (of the city for
locations). Dimensions joined by city match the city text exactly. The
calendar and the location and store dimensions are small and bounded, and are
broadcast once their size is checked; the customer and product key maps are
broadcast while they stay under the bound and shuffle-joined beyond it, where
adaptive execution splits hot keys (a guest customer, a best-selling product).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.calendar import dim_date as calendar
from tillroll.functions.keys import surrogate_key
from tillroll.operators.joins import broadcast_if_small

CALENDAR_START = date(2026, 1, 1)
CALENDAR_END = date(2026, 12, 31)
MART_ORDER = (
    "dim_location", "dim_customers", "dim_products", "dim_stores", "dim_campaigns", "dim_date",
    "fct_orders", "fct_weather",
)


def dim_location(stg_locations: DataFrame) -> DataFrame:
    """One row per location row, keyed by the city."""
    return stg_locations.select(
        surrogate_key("city").alias("location_key"),
        "city", "country", "population", "avg_income", "latitude", "longitude",
    )


def dim_customers(stg_customers: DataFrame) -> DataFrame:
    """One row per raw customer; the city stays text."""
    return stg_customers.select(
        surrogate_key("customer_id").alias("customer_key"),
        "customer_id", "first_name", "last_name", "email", "city", "country", "created_at",
    )


def dim_products(stg_products: DataFrame) -> DataFrame:
    """One row per raw product."""
    return stg_products.select(
        surrogate_key("product_id").alias("product_key"),
        "product_id", "product_name", "category", "unit_price", "created_at",
    )


def _locations_by_city(dim_loc: DataFrame) -> DataFrame:
    return broadcast_if_small(dim_loc.select(F.col("city").alias("__city"), "location_key"))


def dim_stores(stg_stores: DataFrame, dim_loc: DataFrame) -> DataFrame:
    """Stores left-joined to locations; an unknown or null city keeps a null key."""
    loc = _locations_by_city(dim_loc)
    joined = stg_stores.join(loc, stg_stores["city"] == loc["__city"], "left")
    return joined.select(
        surrogate_key("store_id").alias("store_key"), "store_id", "store_name", "location_key", "opened_at"
    )


def dim_campaigns(stg_campaigns: DataFrame, dim_loc: DataFrame) -> DataFrame:
    """Campaigns inner-joined to locations; an unknown city drops the campaign."""
    loc = _locations_by_city(dim_loc)
    joined = stg_campaigns.join(loc, stg_campaigns["city"] == loc["__city"], "inner")
    return joined.select(
        surrogate_key("campaign_id").alias("campaign_key"),
        "campaign_id", "campaign_name", "channel", "location_key", "start_date", "end_date", "budget", "spend",
    )


def dim_date(spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END) -> DataFrame:
    """The calendar from ``start`` to ``end``."""
    return calendar(spark, start, end)


def fct_orders(
    stg_order_items: DataFrame,
    stg_orders: DataFrame,
    dim_cust: DataFrame,
    dim_prod: DataFrame,
    dim_store: DataFrame,
    dim_day: DataFrame,
) -> DataFrame:
    """Sales at order-item grain; any missing partner drops the item.

    Orders are first narrowed by the calendar and joined to stores and
    customers. Items are joined to products while they are short, then to the
    orders, which leaves the sales of an order side by side.
    ``sales_amount`` is quantity times the item's own price, exactly.
    """
    days = F.broadcast(dim_day.select("date_day", "date_key"))
    stores = broadcast_if_small(dim_store.select("store_id", "store_key"))
    customers = broadcast_if_small(dim_cust.select("customer_id", "customer_key"))
    products = broadcast_if_small(dim_prod.select("product_id", "product_key"))
    orders = stg_orders.select("order_id", "customer_id", "store_id", "order_date", "status")
    orders = (
        orders.join(days, F.to_date("order_date") == days["date_day"])
        .join(stores, "store_id")
        .join(customers, "customer_id")
        .select("order_id", "customer_key", "store_key", "date_key", "order_date", "status")
    )
    items = stg_order_items.select("order_item_id", "order_id", "product_id", "quantity", "unit_price")
    joined = items.join(products, "product_id").join(orders, "order_id")
    return joined.select(
        "order_item_id", "order_id", "customer_key", "product_key", "store_key", "date_key", "order_date",
        "status", "quantity", "unit_price",
        (F.col("quantity") * F.col("unit_price")).cast("decimal(38,2)").alias("sales_amount"),
    )


def fct_weather(stg_weather: DataFrame, dim_loc: DataFrame) -> DataFrame:
    """Hourly weather joined to locations on the exact location name."""
    loc = _locations_by_city(dim_loc)
    joined = stg_weather.join(loc, stg_weather["location"] == loc["__city"], "inner")
    return joined.select(
        "location_key", "timestamp", "temperature_2m", "relative_humidity_2m", "precipitation", "wind_speed_10m"
    )
