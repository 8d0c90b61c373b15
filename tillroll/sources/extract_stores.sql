-- Rows of shop_stores at or after the stored raw.stores cursor.
WITH stores_start AS (
    SELECT max(CAST(watermark_value AS DATE)) AS c0 FROM load_cursors WHERE table_name = 'raw.stores'
),
stores_batch AS (
    SELECT x.* FROM shop_stores x, stores_start s
    WHERE x.opened_at IS NOT NULL AND (s.c0 IS NULL OR x.opened_at >= s.c0)
)
SELECT * EXCLUDE (rn) FROM (SELECT *, 0 AS rn FROM stores_batch)
