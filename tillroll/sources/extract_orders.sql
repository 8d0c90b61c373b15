-- Rows of shop_orders at or after the stored raw.orders cursor.
WITH orders_start AS (
    SELECT max(CAST(watermark_value AS TIMESTAMPTZ)) AS c0 FROM load_cursors WHERE table_name = 'raw.orders'
),
orders_batch AS (
    SELECT x.* FROM shop_orders x, orders_start s
    WHERE x.updated_at IS NOT NULL AND (s.c0 IS NULL OR x.updated_at >= s.c0)
)
SELECT * EXCLUDE (rn) FROM (SELECT *, 0 AS rn FROM orders_batch)
