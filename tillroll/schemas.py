"""Schemas of the input and raw tables, and the load spec of each table.

Every column is nullable on purpose: the data-quality checks must be able to
see nulls. Money is ``decimal(18,2)``; ids are 64-bit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
INGESTED_AT = "_ingested_at"
EXTRACTED_AT = "extracted_at"


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


ORDER_COLUMNS = (
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("store_id", LongType()),
    ("order_date", TimestampType()),
    ("status", StringType()),
    ("updated_at", TimestampType()),
)
CUSTOMER_COLUMNS = (
    ("customer_id", LongType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("email", StringType()),
    ("city", StringType()),
    ("country", StringType()),
    ("created_at", TimestampType()),
)
STORE_COLUMNS = (
    ("store_id", LongType()),
    ("store_name", StringType()),
    ("city", StringType()),
    ("country", StringType()),
    ("opened_at", DateType()),
)
PRODUCT_COLUMNS = (
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("unit_price", MONEY),
    ("created_at", TimestampType()),
)
ORDER_ITEM_COLUMNS = (
    ("order_item_id", LongType()),
    ("order_id", LongType()),
    ("product_id", LongType()),
    ("quantity", LongType()),
    ("unit_price", MONEY),
)
CAMPAIGN_COLUMNS = (
    ("campaign_id", LongType()),
    ("campaign_name", StringType()),
    ("channel", StringType()),
    ("city", StringType()),
    ("start_date", DateType()),
    ("end_date", DateType()),
    ("budget", MONEY),
    ("spend", MONEY),
)
WEATHER_COLUMNS = (
    ("location", StringType()),
    ("timestamp", TimestampType()),
    ("temperature_2m", DoubleType()),
    ("relative_humidity_2m", DoubleType()),
    ("precipitation", DoubleType()),
    ("wind_speed_10m", DoubleType()),
)
LOCATION_COLUMNS = (
    ("city", StringType()),
    ("country", StringType()),
    ("population", LongType()),
    ("avg_income", MONEY),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
)

CURSOR_TABLE = _schema(
    ("table_name", StringType()),
    ("watermark_value", StringType()),
    ("completed_at", TimestampType()),
)
CAMPAIGN_LINES = _schema(("file_key", StringType()), ("line_no", LongType()), ("line", StringType()))
WEATHER_PAYLOADS = _schema(
    ("payload_id", LongType()),
    ("location", StringType()),
    ("start_date", DateType()),
    ("end_date", DateType()),
    ("fetched_at", TimestampType()),
    ("payload", StringType()),
)
LOCATIONS = _schema(*LOCATION_COLUMNS)
RAW_CAMPAIGNS = _schema(*CAMPAIGN_COLUMNS, (INGESTED_AT, TimestampType()))
RAW_WEATHER = _schema(*WEATHER_COLUMNS, (INGESTED_AT, TimestampType()))
CAMPAIGN_TEXT_FIELDS = tuple(name for name, _ in CAMPAIGN_COLUMNS)


@dataclass(frozen=True)
class LoadSpec:
    """How one relational table is loaded.

    ``cursor_name`` is the row in the cursor table, ``source`` the extract
    table, ``raw`` the stored raw table, ``cursor`` the column compared with
    the stored cursor and ``kind`` its type: ``timestamp``, ``date`` or ``long``.
    """

    cursor_name: str
    source: str
    raw: str
    keys: tuple[str, ...]
    cursor: str
    kind: str
    columns: tuple[tuple[str, object], ...]

    @property
    def column_names(self) -> list[str]:
        return [name for name, _ in self.columns]

    @property
    def source_schema(self) -> StructType:
        return _schema(*self.columns, (EXTRACTED_AT, TimestampType()))

    @property
    def raw_schema(self) -> StructType:
        return _schema(*self.columns, (INGESTED_AT, TimestampType()))


ORDERS = LoadSpec("raw.orders", "shop_orders", "orders", ("order_id",), "updated_at", "timestamp", ORDER_COLUMNS)
CUSTOMERS = LoadSpec(
    "raw.customers", "shop_customers", "customers", ("customer_id",), "created_at", "timestamp", CUSTOMER_COLUMNS
)
STORES = LoadSpec("raw.stores", "shop_stores", "stores", ("store_id",), "opened_at", "date", STORE_COLUMNS)
PRODUCTS = LoadSpec(
    "raw.products", "shop_products", "products", ("product_id",), "created_at", "timestamp", PRODUCT_COLUMNS
)
ORDER_ITEMS = LoadSpec(
    "raw.order_items", "shop_order_items", "order_items", ("order_item_id",), "order_item_id", "long",
    ORDER_ITEM_COLUMNS,
)

# The relational load runs these in this fixed order.
RELATIONAL_LOADS = (ORDERS, CUSTOMERS, STORES, PRODUCTS, ORDER_ITEMS)

CAMPAIGN_CURSOR = "raw.marketing_campaigns"
WEATHER_CURSOR = "raw.weather"
