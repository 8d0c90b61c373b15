-- Rows of shop_order_items at or after the stored raw.order_items cursor.
WITH order_items_start AS (
    SELECT max(CAST(watermark_value AS BIGINT)) AS c0 FROM load_cursors WHERE table_name = 'raw.order_items'
),
order_items_batch AS (
    SELECT x.* FROM shop_order_items x, order_items_start s
    WHERE x.order_item_id IS NOT NULL AND (s.c0 IS NULL OR x.order_item_id >= s.c0)
)
SELECT * EXCLUDE (rn) FROM (SELECT *, 0 AS rn FROM order_items_batch)
