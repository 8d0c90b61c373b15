"""Runnable jobs, each taking a session and the folder of input tables.

Every job reads the input tables below ``source_dir`` (``<name>.parquet``),
runs the loads it needs into a new warehouse below the session's shared
folder, and returns its result as a DataFrame. Jobs that read a raw table load
it first with the same incremental load the nightly refresh uses.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillroll import schemas
from tillroll.functions.keys import surrogate_key
from tillroll.operators import cleaning, quality
from tillroll.plans import marts
from tillroll.plans.ingest import (
    ingest_campaigns,
    ingest_customers,
    ingest_order_items,
    ingest_orders,
    ingest_products,
    ingest_stores,
    ingest_weather,
    relational_warehouse,
)
from tillroll.plans.staging import staging_model
from tillroll.sources import campaign_files, weather
from tillroll.sources.shop import read_table, stored_cursor

# ---------------------------------------------------------------------------
# Staging models.


def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging view of the loaded raw customers."""
    return staging_model("stg_customers", ingest_customers(spark, source_dir))


def stg_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging view of the locations table, read as delivered."""
    return staging_model("stg_locations", read_table(spark, source_dir, "locations"))


def stg_marketing_campaigns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging view of the loaded raw campaigns."""
    return staging_model("stg_marketing_campaigns", ingest_campaigns(spark, source_dir))


def stg_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging view of the loaded raw order items."""
    return staging_model("stg_order_items", ingest_order_items(spark, source_dir))


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging view of the loaded raw orders."""
    return staging_model("stg_orders", ingest_orders(spark, source_dir))


def stg_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging view of the loaded raw products."""
    return staging_model("stg_products", ingest_products(spark, source_dir))


def stg_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging view of the loaded raw stores."""
    return staging_model("stg_stores", ingest_stores(spark, source_dir))


def stg_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging view of the loaded raw hourly weather."""
    return staging_model("stg_weather", ingest_weather(spark, source_dir))


# ---------------------------------------------------------------------------
# Marts.


def _dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.dim_location(read_table(spark, source_dir, "locations"))


def dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location dimension keyed by city."""
    return _dim_location(spark, source_dir)


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension over the loaded raw customers."""
    return marts.dim_customers(stg_customers(spark, source_dir))


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension over the loaded raw products."""
    return marts.dim_products(stg_products(spark, source_dir))


def dim_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store dimension; stores in unknown cities keep a null location key."""
    return marts.dim_stores(stg_stores(spark, source_dir), _dim_location(spark, source_dir))


def dim_campaigns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaign dimension; campaigns in unknown cities drop."""
    return marts.dim_campaigns(stg_marketing_campaigns(spark, source_dir), _dim_location(spark, source_dir))


def fct_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weather fact: loaded hourly weather joined to locations by name."""
    return marts.fct_weather(stg_weather(spark, source_dir), _dim_location(spark, source_dir))


def _sales_models(spark: SparkSession, source_dir: str, calendar=None) -> dict[str, DataFrame]:
    wh = relational_warehouse(spark, source_dir, "sales")
    stg = {
        name: staging_model(name, wh.read(spec.raw, spec.raw_schema))
        for name, spec in (
            ("stg_customers", schemas.CUSTOMERS), ("stg_products", schemas.PRODUCTS),
            ("stg_stores", schemas.STORES), ("stg_orders", schemas.ORDERS), ("stg_order_items", schemas.ORDER_ITEMS),
        )
    }
    start, end = calendar or (marts.CALENDAR_START, marts.CALENDAR_END)
    out = {
        "dim_customers": marts.dim_customers(stg["stg_customers"]),
        "dim_products": marts.dim_products(stg["stg_products"]),
        "dim_stores": marts.dim_stores(stg["stg_stores"], _dim_location(spark, source_dir)),
        "dim_date": marts.dim_date(spark, start, end),
    }
    out["fct_orders"] = marts.fct_orders(
        stg["stg_order_items"], stg["stg_orders"], out["dim_customers"], out["dim_products"], out["dim_stores"],
        out["dim_date"],
    )
    return out


def fct_orders(spark: SparkSession, source_dir: str, calendar=None) -> DataFrame:
    """The sales fact over freshly loaded raw tables (calendar 2026 by default)."""
    return _sales_models(spark, source_dir, calendar)["fct_orders"]


def surrogate_key_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The key of each distinct loaded customer id."""
    ids = ingest_customers(spark, source_dir).select("customer_id").distinct()
    return ids.select("customer_id", surrogate_key("customer_id").alias("customer_key"))


# ---------------------------------------------------------------------------
# Checks.


def check_not_null(spark: SparkSession, source_dir: str, column: str = "customer_id") -> DataFrame:
    """Raw orders with a null column (customer id by default)."""
    return quality.check_not_null(ingest_orders(spark, source_dir), column)


def check_unique(spark: SparkSession, source_dir: str, column: str = "email") -> DataFrame:
    """Repeated values of a customer-dimension column (email by default)."""
    return quality.check_unique(dim_customers(spark, source_dir), column)


def check_accepted_values(spark: SparkSession, source_dir: str, column: str = "channel", values=quality.CHANNELS):
    """Campaign channels outside the accepted list, with their counts."""
    return quality.check_accepted_values(ingest_campaigns(spark, source_dir), column, values)


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw orders whose customer id is not a raw customer."""
    wh = relational_warehouse(spark, source_dir, "relationships", (schemas.ORDERS, schemas.CUSTOMERS))
    orders = wh.read(schemas.ORDERS.raw, schemas.ORDERS.raw_schema)
    customers = wh.read(schemas.CUSTOMERS.raw, schemas.CUSTOMERS.raw_schema)
    return quality.check_relationships(orders, "customer_id", customers, "customer_id")


def check_accepted_range(spark: SparkSession, source_dir: str, column="relative_humidity_2m", low=0, high=100):
    """Weather-fact rows with humidity outside 0 to 100."""
    return quality.check_accepted_range(fct_weather(spark, source_dir), column, low, high)


def check_campaign_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaigns in the dimension that start after they end."""
    return quality.check_campaign_dates(dim_campaigns(spark, source_dir))


def check_campaign_budget(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaigns in the dimension that spent more than their budget."""
    return quality.check_campaign_budget(dim_campaigns(spark, source_dir))


def check_campaign_duration(spark: SparkSession, source_dir: str, max_days: int = quality.MAX_CAMPAIGN_DAYS):
    """Campaigns in the dimension lasting more than ``max_days`` days."""
    return quality.check_campaign_duration(dim_campaigns(spark, source_dir), max_days)


def check_order_before_signup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order dates of sales rows whose customer signed up after the order."""
    models = _sales_models(spark, source_dir)
    return quality.check_order_before_signup(models["fct_orders"], models["dim_customers"])


def check_future_orders(spark: SparkSession, source_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Sales rows dated after ``as_of`` (default now)."""
    return quality.check_future_orders(fct_orders(spark, source_dir), as_of)


def price_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and sample deviation of positive product prices."""
    return quality.price_stats(dim_products(spark, source_dir))


def check_price_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products priced more than three deviations above the mean."""
    return quality.check_price_outliers(dim_products(spark, source_dir))


# ---------------------------------------------------------------------------
# Campaign files and cleaning steps, over every dated file.


def _campaign_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return campaign_files.scan_campaign_csv(read_table(spark, source_dir, "campaign_lines"))


def select_new_files(spark: SparkSession, source_dir: str, cursor: str | None = "stored") -> DataFrame:
    """Dated campaign files at or after the stored file cursor."""
    if cursor == "stored":
        cursor = stored_cursor(read_table(spark, source_dir, "load_cursors"), schemas.CAMPAIGN_CURSOR)
    return campaign_files.select_new_files(read_table(spark, source_dir, "campaign_lines"), cursor)


def scan_campaign_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text rows of every dated campaign file, bound by header name."""
    return _campaign_rows(spark, source_dir)


def union_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rows of all dated files, with each field under its name whatever the order of a file's columns."""
    return campaign_files.scan_campaign_csv(read_table(spark, source_dir, "campaign_lines"))


def conform_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaign ids typed as integers; text columns unchanged."""
    typed = cleaning.conform_types(_campaign_rows(spark, source_dir))
    return typed.select("file_key", "line_no", "campaign_id", "campaign_name", "channel", "city")


def parse_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaign start and end dates typed from yyyy-MM-dd text."""
    return cleaning.parse_dates(_campaign_rows(spark, source_dir)).select("file_key", "line_no", "start_date", "end_date")


def to_money(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaign budget and spend typed as two-place decimals."""
    return cleaning.to_money(_campaign_rows(spark, source_dir)).select("file_key", "line_no", "budget", "spend")


def replace_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaign cities with the known misspelling fixed."""
    return cleaning.replace_values(_campaign_rows(spark, source_dir)).select("file_key", "line_no", "city")


def filter_valid_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaign rows whose spend is known and not negative."""
    typed = cleaning.to_money(_campaign_rows(spark, source_dir))
    return cleaning.filter_valid_spend(typed).select("file_key", "line_no", "spend")


def filter_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaign rows ending on or after their start."""
    typed = cleaning.parse_dates(_campaign_rows(spark, source_dir))
    return cleaning.filter_date_order(typed).select("file_key", "line_no", "start_date", "end_date")


def drop_incomplete(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed campaign rows with no missing value."""
    typed = cleaning.type_campaigns(_campaign_rows(spark, source_dir))
    return cleaning.drop_incomplete(typed).select("file_key", "line_no", *schemas.CAMPAIGN_TEXT_FIELDS)


def dedup_keep_first(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first row of each campaign id, in file then line order."""
    typed = cleaning.conform_types(_campaign_rows(spark, source_dir)).select("file_key", "line_no", "campaign_id")
    return cleaning.dedup_keep_first(typed).select("campaign_id", "file_key", "line_no")


def clean_campaigns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaign rows after the whole cleaning chain."""
    return cleaning.clean_campaigns(_campaign_rows(spark, source_dir))


# ---------------------------------------------------------------------------
# Weather payloads.


def explode_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per hour of every valid weather payload."""
    return weather.explode_weather(read_table(spark, source_dir, "weather_payloads"))


def normalize_utc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clock times of valid payloads read as UTC, with their positions."""
    return weather.normalize_utc(read_table(spark, source_dir, "weather_payloads"))

