"""Cursor-filtered extracts of the shop tables.

An extract returns every row whose cursor column is at or after the stored
cursor. The comparison is inclusive, so boundary rows are read again and the
upsert absorbs them; it is made in the column's own type against a typed
literal, which Spark pushes down to the Parquet scan. With no cursor every row
with a non-null cursor value passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions.cursors import cursor_literal, parse_cursor
from tillroll.schemas import LoadSpec
from tillroll.session import use_utc

# Marks "use the value stored in the cursor table" for a cursor parameter.
STORED = "stored"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One input table, ``<source_dir>/<name>.parquet``."""
    use_utc(spark)
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def stored_cursor(cursors: DataFrame, cursor_name: str) -> str | None:
    """The watermark text stored for one table, or None when there is no row."""
    rows = cursors.where(F.col("table_name") == cursor_name).select("watermark_value").limit(2).collect()
    if len(rows) > 1:
        raise ValueError(f"cursor table holds {cursor_name} more than once")
    return rows[0][0] if rows else None


def since(df: DataFrame, column: str, cursor, kind: str) -> DataFrame:
    """Rows at or after a typed cursor; any non-null value when it is None."""
    if cursor is None:
        return df.where(F.col(column).isNotNull())
    return df.where(F.col(column) >= cursor_literal(cursor, kind))


def received(df: DataFrame, column: str, after=None, before=None) -> DataFrame:
    """Rows that arrived at or after one time and before another; None for no limit."""
    if after is not None:
        df = df.where(F.col(column) >= F.lit(after).cast("timestamp"))
    if before is not None:
        df = df.where(F.col(column) < F.lit(before).cast("timestamp"))
    return df


def extract(spark: SparkSession, source_dir: str, spec: LoadSpec, cursor=STORED) -> DataFrame:
    """Rows of a shop table at or after a cursor (text, typed value or None)."""
    if cursor == STORED:
        cursor = stored_cursor(read_table(spark, source_dir, "load_cursors"), spec.cursor_name)
    if isinstance(cursor, str):
        cursor = parse_cursor(cursor, spec.kind)
    return since(read_table(spark, source_dir, spec.source), spec.cursor, cursor, spec.kind)


def extract_orders(spark: SparkSession, source_dir: str, cursor=STORED) -> DataFrame:
    """Orders changed at or after the cursor on ``updated_at``."""
    return extract(spark, source_dir, schemas.ORDERS, cursor)


def extract_customers(spark: SparkSession, source_dir: str, cursor=STORED) -> DataFrame:
    """Customers who signed up at or after the cursor on ``created_at``."""
    return extract(spark, source_dir, schemas.CUSTOMERS, cursor)


def extract_stores(spark: SparkSession, source_dir: str, cursor=STORED) -> DataFrame:
    """Stores opened on or after the date cursor on ``opened_at``."""
    return extract(spark, source_dir, schemas.STORES, cursor)


def extract_products(spark: SparkSession, source_dir: str, cursor=STORED) -> DataFrame:
    """Products created at or after the cursor on ``created_at``."""
    return extract(spark, source_dir, schemas.PRODUCTS, cursor)


def extract_order_items(spark: SparkSession, source_dir: str, cursor=STORED) -> DataFrame:
    """Order items whose id is at or above the id cursor."""
    return extract(spark, source_dir, schemas.ORDER_ITEMS, cursor)


def batch_high_water(extracts: DataFrame, cursor: str, extract_col: str = schemas.EXTRACTED_AT) -> DataFrame:
    """Highest cursor value within each extract (one row per extract)."""
    return extracts.groupBy(extract_col).agg(F.max(cursor).alias("high_water"))


def order_batch_high_water(spark: SparkSession, source_dir: str) -> DataFrame:
    """Highest ``updated_at`` of each weekly order extract."""
    return batch_high_water(read_table(spark, source_dir, "shop_orders"), "updated_at")


def order_date_range(orders: DataFrame, last_order_id) -> DataFrame:
    """Date span and highest id of orders whose id is at or above a cursor.

    Always one row; all null when no order qualifies.
    """
    rows = orders if last_order_id is None else orders.where(F.col("order_id") >= F.lit(int(last_order_id)))
    return rows.agg(
        F.min("order_date").alias("start_date"),
        F.max("order_date").alias("end_date"),
        F.max("order_id").alias("max_id_for_range"),
    )


def order_date_range_job(spark: SparkSession, source_dir: str, last_order_id=STORED) -> DataFrame:
    """Order span at or above the stored weather cursor (an order id)."""
    if last_order_id == STORED:
        last_order_id = stored_cursor(read_table(spark, source_dir, "load_cursors"), schemas.WEATHER_CURSOR)
    return order_date_range(read_table(spark, source_dir, "shop_orders"), last_order_id)
