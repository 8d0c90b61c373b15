-- Rows of shop_products at or after the stored raw.products cursor.
WITH products_start AS (
    SELECT max(CAST(watermark_value AS TIMESTAMPTZ)) AS c0 FROM load_cursors WHERE table_name = 'raw.products'
),
products_batch AS (
    SELECT x.* FROM shop_products x, products_start s
    WHERE x.created_at IS NOT NULL AND (s.c0 IS NULL OR x.created_at >= s.c0)
)
SELECT * EXCLUDE (rn) FROM (SELECT *, 0 AS rn FROM products_batch)
