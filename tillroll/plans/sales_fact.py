"""The sales fact kept up to date from one night to the next.

A night's loads change few rows. A sale is affected if its item, order or store
came in one of the night's extracts, or if its customer or product is new.
Only affected sales are joined again; they take the place of their old rows, if
they had any, and the comparison of both tells which sales changed. Dimensions are read from
the raw tables, so the fact equals one built in full. A change of the locations
themselves needs a full build.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators.joins import BROADCAST_ROWS, broadcast_if_small, with_and_without
from tillroll.plans import marts
from tillroll.plans.ingest import load_relational, replace_rows
from tillroll.plans.refresh import SECOND_NIGHT
from tillroll.plans.warehouse import Warehouse
from tillroll.schemas import EXTRACTED_AT, INGESTED_AT, LoadSpec
from tillroll.sources.shop import read_table, received

FACT = "sales_fact"
AFFECTED = "sales_affected"
REPLACED = "sales_replaced"
CHANGES = "sales_changes"
VALUES = ("order_id", "order_date", "status", "quantity", "unit_price", "sales_amount")


def _raw(wh: Warehouse, spec: LoadSpec) -> DataFrame:
    return wh.read(spec.raw, spec.raw_schema)


def sales(wh: Warehouse, locations: DataFrame, items: DataFrame, orders: DataFrame) -> DataFrame:
    """The sales fact of some raw items and orders, with the dimensions as they now are."""
    places = marts.dim_location(locations)
    stores = marts.dim_stores(_raw(wh, schemas.STORES), places)
    customers, products = marts.dim_customers(_raw(wh, schemas.CUSTOMERS)), marts.dim_products(_raw(wh, schemas.PRODUCTS))
    return marts.fct_orders(items, orders, customers, products, stores, marts.dim_date(wh.spark))


def affected_items(wh: Warehouse, source_dir: str, after: datetime, before: datetime | None = None) -> DataFrame:
    """The raw order items whose sales may have changed by the extracts of a time.

    New items are known by their load stamp. Of the others, those count that
    came again or whose order or product did.
    """
    since = F.lit(after).cast("timestamp")

    def came(spec: LoadSpec) -> DataFrame:
        return received(read_table(wh.spark, source_dir, spec.source), EXTRACTED_AT, after, before).select(*spec.keys).distinct()

    def new(spec: LoadSpec) -> DataFrame:
        return _raw(wh, spec).where(F.col(INGESTED_AT) >= since).select(*spec.keys)

    def having(table: DataFrame, ids: DataFrame, key: str) -> DataFrame:
        return table.join(broadcast_if_small(ids), key, "left_semi")

    orders, items = _raw(wh, schemas.ORDERS), _raw(wh, schemas.ORDER_ITEMS)
    by_partner = having(orders, new(schemas.CUSTOMERS), "customer_id").union(having(orders, came(schemas.STORES), "store_id"))
    touched = by_partner.select("order_id").union(came(schemas.ORDERS)).distinct()
    is_new = F.coalesce(F.col(INGESTED_AT) >= since, F.lit(False))
    held = items.where(~is_new)
    again = held.select("order_item_id").join(came(schemas.ORDER_ITEMS), "order_item_id", "left_semi").distinct()
    reasons = {"order_id": touched, "product_id": new(schemas.PRODUCTS).distinct(), "order_item_id": again}
    for key, ids in reasons.items():
        held = held.join(broadcast_if_small(ids.withColumn(f"by_{key}", F.lit(True))), key, "left")
    held = held.where(F.coalesce(*[f"by_{key}" for key in reasons]))
    return items.where(is_new).unionByName(held.select(*items.columns)).drop(INGESTED_AT)


def changed_sales(old: DataFrame, fresh: DataFrame) -> DataFrame:
    """Items whose rows differ in any column or in number, with their newest values and the ``change``."""

    def rows(table: DataFrame, name: str) -> DataFrame:
        # An item has a row for each time that its store's city is listed, so the lists are short.
        row = F.struct(*[c for c in table.columns if c != "order_item_id"])
        return table.groupBy("order_item_id").agg(F.array_sort(F.collect_list(row)).alias(name))

    both = rows(old, "old").join(rows(fresh, "fresh"), "order_item_id", "full").where("NOT old <=> fresh")
    change = F.when(F.col("old").isNull(), "added").when(F.col("fresh").isNull(), "removed").otherwise("updated")
    last = both.select("order_item_id", change.alias("change"), F.coalesce("fresh", "old")[0].alias("row"))
    return last.select("order_item_id", "change", *[f"row.{c}" for c in VALUES])


def added_sales(fresh: DataFrame) -> DataFrame:
    """One row for each item of sales that the fact did not hold, as ``changed_sales`` gives it."""
    # Rows of one item differ in none of these values.
    return fresh.select("order_item_id", F.lit("added").alias("change"), *VALUES).dropDuplicates(["order_item_id"])


def build(wh: Warehouse, locations: DataFrame) -> None:
    """The whole fact, in place of any earlier one."""
    wh.store.replace(FACT, sales(wh, locations, _raw(wh, schemas.ORDER_ITEMS), _raw(wh, schemas.ORDERS)))


def update(wh: Warehouse, source_dir: str, after: datetime, before: datetime | None = None) -> DataFrame:
    """Bring the fact up to date after the loads of some extracts, and return the sales that changed."""
    wh.store.replace(AFFECTED, affected_items(wh, source_dir, after, before))
    items, fact = wh.read(AFFECTED), wh.read(FACT)
    # Few of the affected items had a sale before: most are new.
    replaced = fact.select("order_item_id").join(items.select("order_item_id"), "order_item_id", "left_semi").distinct()
    wh.store.replace(REPLACED, replaced)
    replaced = wh.read(REPLACED)
    fresh = sales(wh, read_table(wh.spark, source_dir, "locations"), items, _orders_of(wh, items)).persist()
    try:
        old, _ = with_and_without(fact, replaced, "order_item_id")
        again, added = with_and_without(fresh, replaced, "order_item_id")
        wh.store.replace(CHANGES, changed_sales(old, again).unionByName(added_sales(added)))
        replace_rows(wh, FACT, replaced, fresh, "order_item_id")
    finally:
        fresh.unpersist()
    return wh.read(CHANGES)


def _orders_of(wh: Warehouse, items: DataFrame) -> DataFrame:
    """Raw orders for a join with the items: only theirs if they are few, else all, which the join narrows as well."""
    orders, ids = _raw(wh, schemas.ORDERS), items.select("order_id")
    return orders.join(F.broadcast(ids.distinct()), "order_id", "left_semi") if ids.count() <= BROADCAST_ROWS else orders


def update_sales_fact(spark: SparkSession, source_dir: str, second_night: datetime = SECOND_NIGHT) -> DataFrame:
    """The sales that changed in the second of two nights over one warehouse."""
    wh = Warehouse.fresh(spark, "sales-fact", read_table(spark, source_dir, "load_cursors"))
    load_relational(wh, source_dir, before=second_night)
    build(wh, read_table(spark, source_dir, "locations"))
    load_relational(wh, source_dir, after=second_night)
    return update(wh, source_dir, after=second_night)
