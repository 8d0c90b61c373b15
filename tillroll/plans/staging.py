"""Staging models: the raw tables' columns, unchanged.

No rename, cast, trim, filter or dedup happens here; the models exist so that
checks and marts read a fixed column list. ``locations`` has no loader and is
read as delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll import schemas
from tillroll.plans.ingest import CAMPAIGNS, WEATHER
from tillroll.plans.warehouse import Warehouse

STAGING_COLUMNS = {
    "stg_customers": (
        "customer_id", "first_name", "last_name", "email", "city", "country", "created_at", "_ingested_at",
    ),
    "stg_locations": ("city", "country", "population", "avg_income", "latitude", "longitude"),
    "stg_marketing_campaigns": (
        "campaign_id", "campaign_name", "channel", "city", "start_date", "end_date", "budget", "spend",
        "_ingested_at",
    ),
    "stg_order_items": ("order_item_id", "order_id", "product_id", "quantity", "unit_price", "_ingested_at"),
    "stg_orders": ("order_id", "customer_id", "store_id", "order_date", "status", "updated_at", "_ingested_at"),
    "stg_products": ("product_id", "product_name", "category", "unit_price", "created_at", "_ingested_at"),
    "stg_stores": ("store_id", "store_name", "city", "country", "opened_at", "_ingested_at"),
    "stg_weather": (
        "location", "timestamp", "temperature_2m", "relative_humidity_2m", "precipitation", "wind_speed_10m",
        "_ingested_at",
    ),
}

RAW_TABLES = {
    "stg_customers": (schemas.CUSTOMERS.raw, schemas.CUSTOMERS.raw_schema),
    "stg_marketing_campaigns": (CAMPAIGNS, schemas.RAW_CAMPAIGNS),
    "stg_order_items": (schemas.ORDER_ITEMS.raw, schemas.ORDER_ITEMS.raw_schema),
    "stg_orders": (schemas.ORDERS.raw, schemas.ORDERS.raw_schema),
    "stg_products": (schemas.PRODUCTS.raw, schemas.PRODUCTS.raw_schema),
    "stg_stores": (schemas.STORES.raw, schemas.STORES.raw_schema),
    "stg_weather": (WEATHER, schemas.RAW_WEATHER),
}


def staging_model(name: str, raw: DataFrame) -> DataFrame:
    """The staging model ``name`` over its raw table."""
    return raw.select(*STAGING_COLUMNS[name])


def staging_models(wh: Warehouse, locations: DataFrame, register: bool = True) -> dict[str, DataFrame]:
    """All eight staging models, also registered as temporary views."""
    models = {"stg_locations": staging_model("stg_locations", locations)}
    for name, (table, schema) in RAW_TABLES.items():
        models[name] = staging_model(name, wh.read(table, schema))
    if register:
        for name, df in models.items():
            df.createOrReplaceTempView(name)
    return models
