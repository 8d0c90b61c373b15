-- Store dimension: raw stores left-joined to locations by city.
WITH stores_start AS (
    SELECT max(CAST(watermark_value AS DATE)) AS c0 FROM load_cursors WHERE table_name = 'raw.stores'
),
stores_batch AS (
    SELECT x.* FROM shop_stores x, stores_start s
    WHERE x.opened_at IS NOT NULL AND (s.c0 IS NULL OR x.opened_at >= s.c0)
),
stores_steps AS (
    SELECT m.extracted_at,
           greatest(s.c0, max(m.hw) OVER (ORDER BY m.extracted_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS cur
    FROM (SELECT extracted_at, max(opened_at) AS hw FROM stores_batch GROUP BY extracted_at) m, stores_start s
),
stores_kept AS (
    SELECT DISTINCT b.* FROM stores_batch b JOIN stores_steps st ON b.extracted_at = st.extracted_at
    WHERE st.cur IS NULL OR b.opened_at >= st.cur
),
raw_stores AS (
    SELECT k.store_id, k.store_name, k.city, k.country, k.opened_at, k.first_at AS _ingested_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY extracted_at DESC) AS rn,
               min(extracted_at) OVER (PARTITION BY store_id) AS first_at
        FROM stores_kept
    ) k
    WHERE k.rn = 1
),
dim_location AS (
    SELECT CAST(('0x' || substr(md5(CAST(city AS VARCHAR)), 1, 15)) AS BIGINT) AS location_key, city, country, population, avg_income, latitude, longitude FROM locations
)
SELECT CAST(('0x' || substr(md5(CAST(s.store_id AS VARCHAR)), 1, 15)) AS BIGINT) AS store_key, s.store_id, s.store_name, l.location_key, s.opened_at
FROM raw_stores s LEFT JOIN dim_location l ON s.city = l.city
