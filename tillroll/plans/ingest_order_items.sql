-- Raw order_items after replaying every extract under the load cursor.
WITH order_items_start AS (
    SELECT max(CAST(watermark_value AS BIGINT)) AS c0 FROM load_cursors WHERE table_name = 'raw.order_items'
),
order_items_batch AS (
    SELECT x.* FROM shop_order_items x, order_items_start s
    WHERE x.order_item_id IS NOT NULL AND (s.c0 IS NULL OR x.order_item_id >= s.c0)
),
order_items_steps AS (
    SELECT m.extracted_at,
           greatest(s.c0, max(m.hw) OVER (ORDER BY m.extracted_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS cur
    FROM (SELECT extracted_at, max(order_item_id) AS hw FROM order_items_batch GROUP BY extracted_at) m, order_items_start s
),
order_items_kept AS (
    SELECT DISTINCT b.* FROM order_items_batch b JOIN order_items_steps st ON b.extracted_at = st.extracted_at
    WHERE st.cur IS NULL OR b.order_item_id >= st.cur
),
raw_order_items AS (
    SELECT k.order_item_id, k.order_id, k.product_id, k.quantity, k.unit_price, k.first_at AS _ingested_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY extracted_at DESC) AS rn,
               min(extracted_at) OVER (PARTITION BY order_item_id) AS first_at
        FROM order_items_kept
    ) k
    WHERE k.rn = 1
)
SELECT * FROM raw_order_items
