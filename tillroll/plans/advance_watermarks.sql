-- Cursors moved to the high-water mark of one batch per relational table.
WITH orders_start AS (
    SELECT max(CAST(watermark_value AS TIMESTAMPTZ)) AS c0 FROM load_cursors WHERE table_name = 'raw.orders'
),
orders_batch AS (
    SELECT x.* FROM shop_orders x, orders_start s
    WHERE x.updated_at IS NOT NULL AND (s.c0 IS NULL OR x.updated_at >= s.c0)
),
customers_start AS (
    SELECT max(CAST(watermark_value AS TIMESTAMPTZ)) AS c0 FROM load_cursors WHERE table_name = 'raw.customers'
),
customers_batch AS (
    SELECT x.* FROM shop_customers x, customers_start s
    WHERE x.created_at IS NOT NULL AND (s.c0 IS NULL OR x.created_at >= s.c0)
),
stores_start AS (
    SELECT max(CAST(watermark_value AS DATE)) AS c0 FROM load_cursors WHERE table_name = 'raw.stores'
),
stores_batch AS (
    SELECT x.* FROM shop_stores x, stores_start s
    WHERE x.opened_at IS NOT NULL AND (s.c0 IS NULL OR x.opened_at >= s.c0)
),
products_start AS (
    SELECT max(CAST(watermark_value AS TIMESTAMPTZ)) AS c0 FROM load_cursors WHERE table_name = 'raw.products'
),
products_batch AS (
    SELECT x.* FROM shop_products x, products_start s
    WHERE x.created_at IS NOT NULL AND (s.c0 IS NULL OR x.created_at >= s.c0)
),
order_items_start AS (
    SELECT max(CAST(watermark_value AS BIGINT)) AS c0 FROM load_cursors WHERE table_name = 'raw.order_items'
),
order_items_batch AS (
    SELECT x.* FROM shop_order_items x, order_items_start s
    WHERE x.order_item_id IS NOT NULL AND (s.c0 IS NULL OR x.order_item_id >= s.c0)
),
moves AS (
    SELECT 'raw.orders' AS table_name,
           CASE WHEN m IS NOT NULL AND (c0 IS NULL OR m > c0) THEN CASE WHEN microsecond(m) % 1000000 = 0 THEN strftime(m, '%Y-%m-%d %H:%M:%S') ELSE strftime(m, '%Y-%m-%d %H:%M:%S.%f') END || '+00:00' END AS moved
    FROM (SELECT max(b.updated_at) AS m, any_value(s.c0) AS c0 FROM orders_batch b RIGHT JOIN orders_start s ON TRUE)
    UNION ALL
    SELECT 'raw.customers' AS table_name,
           CASE WHEN m IS NOT NULL AND (c0 IS NULL OR m > c0) THEN CASE WHEN microsecond(m) % 1000000 = 0 THEN strftime(m, '%Y-%m-%d %H:%M:%S') ELSE strftime(m, '%Y-%m-%d %H:%M:%S.%f') END || '+00:00' END AS moved
    FROM (SELECT max(b.created_at) AS m, any_value(s.c0) AS c0 FROM customers_batch b RIGHT JOIN customers_start s ON TRUE)
    UNION ALL
    SELECT 'raw.stores' AS table_name,
           CASE WHEN m IS NOT NULL AND (c0 IS NULL OR m > c0) THEN strftime(m, '%Y-%m-%d') END AS moved
    FROM (SELECT max(b.opened_at) AS m, any_value(s.c0) AS c0 FROM stores_batch b RIGHT JOIN stores_start s ON TRUE)
    UNION ALL
    SELECT 'raw.products' AS table_name,
           CASE WHEN m IS NOT NULL AND (c0 IS NULL OR m > c0) THEN CASE WHEN microsecond(m) % 1000000 = 0 THEN strftime(m, '%Y-%m-%d %H:%M:%S') ELSE strftime(m, '%Y-%m-%d %H:%M:%S.%f') END || '+00:00' END AS moved
    FROM (SELECT max(b.created_at) AS m, any_value(s.c0) AS c0 FROM products_batch b RIGHT JOIN products_start s ON TRUE)
    UNION ALL
    SELECT 'raw.order_items' AS table_name,
           CASE WHEN m IS NOT NULL AND (c0 IS NULL OR m > c0) THEN CAST(m AS VARCHAR) END AS moved
    FROM (SELECT max(b.order_item_id) AS m, any_value(s.c0) AS c0 FROM order_items_batch b RIGHT JOIN order_items_start s ON TRUE)
)
SELECT table_name, coalesce(m.moved, c.watermark_value) AS watermark_value
FROM load_cursors c LEFT JOIN moves m USING (table_name)
UNION ALL
SELECT table_name, moved FROM moves WHERE moved IS NOT NULL AND table_name NOT IN (SELECT table_name FROM load_cursors)
