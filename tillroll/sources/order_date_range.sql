-- Order date span and highest id at or above the stored weather cursor.
SELECT min(order_date) AS start_date, max(order_date) AS end_date, max(order_id) AS max_id_for_range
FROM shop_orders
WHERE order_id >= (SELECT CAST(watermark_value AS BIGINT) FROM load_cursors WHERE table_name = 'raw.weather')
