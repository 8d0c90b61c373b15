-- Raw orders after one run over the earliest extract at or above the cursor.
WITH orders_start AS (
    SELECT max(CAST(watermark_value AS TIMESTAMPTZ)) AS c0 FROM load_cursors WHERE table_name = 'raw.orders'
),
orders_batch AS (
    SELECT x.* FROM shop_orders x, orders_start s
    WHERE x.updated_at IS NOT NULL AND (s.c0 IS NULL OR x.updated_at >= s.c0)
),
first_extract AS (SELECT min(extracted_at) AS e FROM orders_batch)
SELECT DISTINCT order_id, customer_id, store_id, order_date, status, updated_at, extracted_at AS _ingested_at
FROM orders_batch WHERE extracted_at = (SELECT e FROM first_extract)
