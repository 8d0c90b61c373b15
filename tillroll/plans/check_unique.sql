-- Customer emails found in two or more dimension rows.
WITH customers_start AS (
    SELECT max(CAST(watermark_value AS TIMESTAMPTZ)) AS c0 FROM load_cursors WHERE table_name = 'raw.customers'
),
customers_batch AS (
    SELECT x.* FROM shop_customers x, customers_start s
    WHERE x.created_at IS NOT NULL AND (s.c0 IS NULL OR x.created_at >= s.c0)
),
customers_steps AS (
    SELECT m.extracted_at,
           greatest(s.c0, max(m.hw) OVER (ORDER BY m.extracted_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS cur
    FROM (SELECT extracted_at, max(created_at) AS hw FROM customers_batch GROUP BY extracted_at) m, customers_start s
),
customers_kept AS (
    SELECT DISTINCT b.* FROM customers_batch b JOIN customers_steps st ON b.extracted_at = st.extracted_at
    WHERE st.cur IS NULL OR b.created_at >= st.cur
),
raw_customers AS (
    SELECT k.customer_id, k.first_name, k.last_name, k.email, k.city, k.country, k.created_at, k.first_at AS _ingested_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at DESC) AS rn,
               min(extracted_at) OVER (PARTITION BY customer_id) AS first_at
        FROM customers_kept
    ) k
    WHERE k.rn = 1
)
SELECT email, count(*) AS n_records FROM raw_customers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
