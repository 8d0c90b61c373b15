-- Row count of each of the eight marts.
WITH dated AS (
    SELECT file_key, line_no, line FROM campaign_lines
    WHERE regexp_matches(file_key, '(^|/)[^/]*_([0-9]{8})\.csv$')
      AND regexp_extract(file_key, '(^|/)[^/]*_([0-9]{8})\.csv$', 2)
          >= coalesce((SELECT watermark_value FROM load_cursors WHERE table_name = 'raw.marketing_campaigns'), '')
),
split AS (
    SELECT file_key, line_no,
           list_transform(
               regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda x: CASE WHEN x = '' THEN NULL
                         WHEN regexp_matches(x, '^".*"$') THEN replace(substr(x, 2, length(x) - 2), '""', '"')
                         ELSE x END
           ) AS f
    FROM dated
    WHERE line_no = 1 OR NOT regexp_matches(line, '^\s*$')
),
headers AS (SELECT file_key, f AS h FROM split WHERE line_no = 1),
text_rows AS (
    SELECT s.file_key, s.line_no,
           CASE WHEN coalesce(list_position(h.h, 'campaign_id'), 0) > 0 THEN s.f[coalesce(list_position(h.h, 'campaign_id'), 0)] END AS campaign_id,
           CASE WHEN coalesce(list_position(h.h, 'campaign_name'), 0) > 0 THEN s.f[coalesce(list_position(h.h, 'campaign_name'), 0)] END AS campaign_name,
           CASE WHEN coalesce(list_position(h.h, 'channel'), 0) > 0 THEN s.f[coalesce(list_position(h.h, 'channel'), 0)] END AS channel,
           CASE WHEN coalesce(list_position(h.h, 'city'), 0) > 0 THEN s.f[coalesce(list_position(h.h, 'city'), 0)] END AS city,
           CASE WHEN coalesce(list_position(h.h, 'start_date'), 0) > 0 THEN s.f[coalesce(list_position(h.h, 'start_date'), 0)] END AS start_date,
           CASE WHEN coalesce(list_position(h.h, 'end_date'), 0) > 0 THEN s.f[coalesce(list_position(h.h, 'end_date'), 0)] END AS end_date,
           CASE WHEN coalesce(list_position(h.h, 'budget'), 0) > 0 THEN s.f[coalesce(list_position(h.h, 'budget'), 0)] END AS budget,
           CASE WHEN coalesce(list_position(h.h, 'spend'), 0) > 0 THEN s.f[coalesce(list_position(h.h, 'spend'), 0)] END AS spend
    FROM split s JOIN headers h ON s.file_key = h.file_key
    WHERE s.line_no > 1
),
typed AS (
    SELECT file_key, line_no,
           CASE WHEN regexp_matches(campaign_id, '^[+-]?[0-9]+(\.0*)?$')
                THEN TRY_CAST(regexp_extract(campaign_id, '^([+-]?[0-9]+)', 1) AS BIGINT) END AS campaign_id,
           campaign_name, channel, city,
           CASE WHEN regexp_matches(start_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(start_date AS DATE) END AS start_date,
           CASE WHEN regexp_matches(end_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(end_date AS DATE) END AS end_date,
           CASE WHEN regexp_matches(budget, '^-?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(budget AS DECIMAL(18, 2)) END AS budget,
           CASE WHEN regexp_matches(spend, '^-?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(spend AS DECIMAL(18, 2)) END AS spend
    FROM text_rows
),
firsts AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY file_key, line_no) AS rn
        FROM typed WHERE campaign_id IS NOT NULL
    ) WHERE rn = 1
),
cleaned AS (
    SELECT campaign_id, campaign_name, channel,
           CASE WHEN city = 'Stavgrad' THEN 'Stavograd' ELSE city END AS city,
           start_date, end_date, budget, spend
    FROM firsts
    WHERE spend IS NOT NULL AND spend >= 0 AND end_date >= start_date
),
raw_campaigns AS (SELECT * FROM cleaned WHERE campaign_id IS NOT NULL AND campaign_name IS NOT NULL AND channel IS NOT NULL AND city IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL AND budget IS NOT NULL AND spend IS NOT NULL),
dim_location AS (
    SELECT CAST(('0x' || substr(md5(CAST(city AS VARCHAR)), 1, 15)) AS BIGINT) AS location_key, city FROM locations
),
dim_campaigns AS (
    SELECT CAST(('0x' || substr(md5(CAST(c.campaign_id AS VARCHAR)), 1, 15)) AS BIGINT) AS campaign_key,
           c.campaign_id, c.campaign_name, c.channel, l.location_key, c.start_date, c.end_date, c.budget, c.spend
    FROM raw_campaigns c JOIN dim_location l ON c.city = l.city
),
orders_start AS (
    SELECT max(CAST(watermark_value AS TIMESTAMPTZ)) AS c0 FROM load_cursors WHERE table_name = 'raw.orders'
),
orders_batch AS (
    SELECT x.* FROM shop_orders x, orders_start s
    WHERE x.updated_at IS NOT NULL AND (s.c0 IS NULL OR x.updated_at >= s.c0)
),
orders_steps AS (
    SELECT m.extracted_at,
           greatest(s.c0, max(m.hw) OVER (ORDER BY m.extracted_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS cur
    FROM (SELECT extracted_at, max(updated_at) AS hw FROM orders_batch GROUP BY extracted_at) m, orders_start s
),
orders_kept AS (
    SELECT DISTINCT b.* FROM orders_batch b JOIN orders_steps st ON b.extracted_at = st.extracted_at
    WHERE st.cur IS NULL OR b.updated_at >= st.cur
),
raw_orders AS (
    SELECT k.order_id, k.customer_id, k.store_id, k.order_date, k.status, k.updated_at, k.first_at AS _ingested_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) AS rn,
               min(extracted_at) OVER (PARTITION BY order_id) AS first_at
        FROM orders_kept
    ) k
    WHERE k.rn = 1
),
customers_start AS (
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
),
stores_start AS (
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
products_start AS (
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
order_items_start AS (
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
),
dim_location_f AS (
    SELECT CAST(('0x' || substr(md5(CAST(city AS VARCHAR)), 1, 15)) AS BIGINT) AS location_key, city, country, population, avg_income, latitude, longitude FROM locations
),
dim_date AS (SELECT CAST(strftime(d, '%Y%m%d') AS BIGINT) AS date_key, CAST(d AS DATE) AS date_day
             FROM generate_series(DATE '2026-01-01', DATE '2026-12-31', INTERVAL 1 DAY) g(d)),
fct_orders AS (
    SELECT i.order_item_id, i.order_id, CAST(('0x' || substr(md5(CAST(c.customer_id AS VARCHAR)), 1, 15)) AS BIGINT) AS customer_key, CAST(('0x' || substr(md5(CAST(p.product_id AS VARCHAR)), 1, 15)) AS BIGINT) AS product_key,
           CAST(('0x' || substr(md5(CAST(s.store_id AS VARCHAR)), 1, 15)) AS BIGINT) AS store_key, d.date_key, o.order_date, o.status, i.quantity, i.unit_price,
           CAST(i.quantity * i.unit_price AS DECIMAL(38, 2)) AS sales_amount
    FROM raw_order_items i
    JOIN raw_orders o ON i.order_id = o.order_id
    JOIN raw_customers c ON o.customer_id = c.customer_id
    JOIN raw_products p ON i.product_id = p.product_id
    JOIN (SELECT s.store_id FROM raw_stores s LEFT JOIN dim_location_f l ON s.city = l.city) s ON o.store_id = s.store_id
    JOIN dim_date d ON CAST(timezone('UTC', o.order_date) AS DATE) = d.date_day
),
checked AS (
    SELECT payload_id, location, fetched_at,
           CAST(json_extract(js, '$.hourly.time') AS VARCHAR[]) AS t,
           CAST(json_extract(js, '$.hourly.temperature_2m') AS DOUBLE[]) AS a,
           CAST(json_extract(js, '$.hourly.relative_humidity_2m') AS DOUBLE[]) AS b,
           CAST(json_extract(js, '$.hourly.precipitation') AS DOUBLE[]) AS c,
           CAST(json_extract(js, '$.hourly.wind_speed_10m') AS DOUBLE[]) AS d
    FROM (SELECT *, CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN payload END AS js FROM weather_payloads)
),
valid AS (
    SELECT * FROM checked
    WHERE t IS NOT NULL AND a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL AND d IS NOT NULL
      AND len(t) = len(a) AND len(t) = len(b) AND len(t) = len(c) AND len(t) = len(d)
),
hours AS (
    SELECT payload_id, CAST(i - 1 AS BIGINT) AS hour_index, location, fetched_at,
           timezone('UTC', strptime(t[i], '%Y-%m-%dT%H:%M')) AS "timestamp",
           a[i] AS temperature_2m, b[i] AS relative_humidity_2m, c[i] AS precipitation, d[i] AS wind_speed_10m
    FROM valid, generate_series(1, len(t)) g(i)
),
raw_weather AS (
    SELECT location, "timestamp", temperature_2m, relative_humidity_2m, precipitation, wind_speed_10m
    FROM (SELECT *, row_number() OVER (PARTITION BY location, "timestamp"
                                       ORDER BY fetched_at DESC, payload_id DESC, hour_index DESC) AS rn FROM hours)
    WHERE rn = 1
),
dim_location_w AS (
    SELECT CAST(('0x' || substr(md5(CAST(city AS VARCHAR)), 1, 15)) AS BIGINT) AS location_key, city, country, population, avg_income, latitude, longitude FROM locations
)
SELECT 'dim_location' AS mart, count(*) AS row_count FROM locations
UNION ALL SELECT 'dim_customers', count(*) FROM raw_customers
UNION ALL SELECT 'dim_products', count(*) FROM raw_products
UNION ALL SELECT 'dim_stores', count(*) FROM raw_stores s LEFT JOIN dim_location l ON s.city = l.city
UNION ALL SELECT 'dim_campaigns', count(*) FROM dim_campaigns
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'fct_orders', count(*) FROM fct_orders
UNION ALL SELECT 'fct_weather', count(*) FROM raw_weather w JOIN dim_location_w l ON w.location = l.city
