-- Products priced more than three deviations above the positive mean.
WITH products_start AS (
    SELECT max(CAST(watermark_value AS TIMESTAMPTZ)) AS c0 FROM load_cursors WHERE table_name = 'raw.products'
),
products_batch AS (
    SELECT x.* FROM shop_products x, products_start s
    WHERE x.created_at IS NOT NULL AND (s.c0 IS NULL OR x.created_at >= s.c0)
),
products_steps AS (
    SELECT m.extracted_at,
           greatest(s.c0, max(m.hw) OVER (ORDER BY m.extracted_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS cur
    FROM (SELECT extracted_at, max(created_at) AS hw FROM products_batch GROUP BY extracted_at) m, products_start s
),
products_kept AS (
    SELECT DISTINCT b.* FROM products_batch b JOIN products_steps st ON b.extracted_at = st.extracted_at
    WHERE st.cur IS NULL OR b.created_at >= st.cur
),
raw_products AS (
    SELECT k.product_id, k.product_name, k.category, k.unit_price, k.created_at, k.first_at AS _ingested_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY extracted_at DESC) AS rn,
               min(extracted_at) OVER (PARTITION BY product_id) AS first_at
        FROM products_kept
    ) k
    WHERE k.rn = 1
),
stats AS (SELECT avg(CAST(unit_price AS DOUBLE)) AS a, stddev_samp(CAST(unit_price AS DOUBLE)) AS s FROM raw_products WHERE unit_price > 0),
scored AS (SELECT p.product_id, p.unit_price, st.a AS avg_price, st.s AS stddev_price,
                  (CAST(p.unit_price AS DOUBLE) - st.a) / nullif(st.s, 0) AS z
           FROM raw_products p, stats st)
SELECT product_id, unit_price, avg_price, stddev_price, round(z, 2) AS z_score,
       CASE WHEN z > 10 THEN 'EXTREME' WHEN z > 5 THEN 'SEVERE' ELSE 'MODERATE' END AS severity
FROM scored WHERE z > 3 ORDER BY z_score DESC
