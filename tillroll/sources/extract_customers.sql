-- Rows of shop_customers at or after the stored raw.customers cursor.
WITH customers_start AS (
    SELECT max(CAST(watermark_value AS TIMESTAMPTZ)) AS c0 FROM load_cursors WHERE table_name = 'raw.customers'
),
customers_batch AS (
    SELECT x.* FROM shop_customers x, customers_start s
    WHERE x.created_at IS NOT NULL AND (s.c0 IS NULL OR x.created_at >= s.c0)
)
SELECT * EXCLUDE (rn) FROM (SELECT *, 0 AS rn FROM customers_batch)
