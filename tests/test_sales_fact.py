"""The sales fact brought up to date equals one built in full."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timezone

import pytest

from tests.oracle import as_multiset, normal
from tillroll.plans import sales_fact
from tillroll.plans.ingest import load_relational
from tillroll.plans.warehouse import Warehouse
from tillroll.sources.shop import read_table


def rows_by_item(fact):
    found = {}
    for row in fact.collect():
        found.setdefault(row.order_item_id, Counter())[tuple(normal(v) for v in row)] += 1
    return found


@pytest.mark.parametrize("folder,range_bytes", [("odd_dir", 1 << 40), ("small_dir", 20_000)])
def test_an_updated_fact_equals_a_full_build(spark, request, folder, range_bytes):
    source_dir = request.getfixturevalue(folder)
    locations = read_table(spark, source_dir, "locations")
    first, second = datetime(2026, 5, 1, tzinfo=timezone.utc), datetime(2026, 9, 1, tzinfo=timezone.utc)
    wh = Warehouse.fresh(spark, "fact-test", read_table(spark, source_dir, "load_cursors"))
    wh.range_bytes = range_bytes
    load_relational(wh, source_dir, before=first)
    sales_fact.build(wh, locations)
    for after, before in ((first, second), (second, None)):
        old = rows_by_item(wh.read(sales_fact.FACT))
        load_relational(wh, source_dir, after=after, before=before)
        changes = {r.order_item_id: r for r in sales_fact.update(wh, source_dir, after, before).collect()}
        new = rows_by_item(wh.read(sales_fact.FACT))
        want = {item: "added" if item not in old else "removed" if item not in new else "updated" for item in old.keys() | new.keys() if old.get(item) != new.get(item)}
        assert {item: r.change for item, r in changes.items()} == want and "added" in want.values()
        built = rows_by_item(sales_fact.sales(wh, locations, wh.read("order_items"), wh.read("orders")))
        assert new == built
        names = ("order_item_id", "order_id", "order_date", "status", "quantity", "unit_price", "sales_amount")
        columns = wh.read(sales_fact.FACT).columns
        for item, r in changes.items():
            values = dict(zip(columns, next(iter(new.get(item) or old[item]))))
            assert tuple(normal(r[name]) for name in names) == tuple(values[name] for name in names)
    later = datetime(2027, 6, 1, tzinfo=timezone.utc)
    load_relational(wh, source_dir, after=later)
    assert sales_fact.update(wh, source_dir, later).count() == 0


def test_a_new_customer_and_a_store_that_moves_change_their_sales(spark, small_dir):
    """Customer and store rows made up for the test complete and double the sales that point at them."""
    from tillroll import schemas

    locations = read_table(spark, small_dir, "locations")
    twice = locations.groupBy("city").count().where("count > 1").first()["city"]
    wh = Warehouse.fresh(spark, "fact-partners", read_table(spark, small_dir, "load_cursors"))
    load_relational(wh, small_dir)
    customers, stores = schemas.CUSTOMERS, schemas.STORES
    held = wh.read("customers", customers.raw_schema)
    sold = sales_fact.sales(wh, locations, wh.read("order_items"), wh.read("orders")).select("order_id").distinct()
    order = wh.read("orders").join(sold, "order_id").join(wh.read("stores").where(f"city <> '{twice}'"), "store_id", "left_semi").orderBy("order_id").first()
    wh.store.replace("customers", spark.createDataFrame(held.where(f"customer_id <> {order.customer_id}").collect(), held.schema))
    sales_fact.build(wh, locations)
    before = rows_by_item(wh.read(sales_fact.FACT))
    now = "timestamp '2027-03-01 00:00:00'"
    customer = held.where(f"customer_id = {order.customer_id}").selectExpr(*customers.column_names, f"{now} AS _ingested_at").collect()
    wh.store.append("customers", spark.createDataFrame(customer, held.schema))
    moved = wh.read("stores", stores.raw_schema)
    changed = moved.selectExpr(*[f"CASE WHEN store_id = {order.store_id} THEN '{twice}' ELSE city END AS city" if c == "city" else c for c in moved.columns]).collect()
    wh.store.replace("stores", spark.createDataFrame(changed, moved.schema))
    folder = f"{wh.root}/extracts"
    for spec in schemas.RELATIONAL_LOADS:
        table = read_table(spark, small_dir, spec.source)
        came = table.where(f"store_id = {order.store_id}").limit(1).selectExpr(*spec.column_names, f"{now} AS extracted_at") if spec is stores else table.where("false")
        came.write.parquet(f"{folder}/{spec.source}.parquet")
    locations.write.parquet(f"{folder}/locations.parquet")
    changes = {r.order_item_id: r.change for r in sales_fact.update(wh, folder, datetime(2027, 2, 1, tzinfo=timezone.utc)).collect()}
    after = rows_by_item(wh.read(sales_fact.FACT))
    assert set(changes.values()) == {"added", "updated"} and all(after[item] != before.get(item) for item in changes)
    built = sales_fact.sales(wh, locations, wh.read("order_items"), wh.read("orders"))
    assert as_multiset(map(tuple, wh.read(sales_fact.FACT).collect())) == as_multiset(map(tuple, built.collect()))
