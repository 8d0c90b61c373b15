-- Failures and status of every declared check and rule over the built models.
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
),
stg_locations AS (SELECT * FROM locations),
stg_orders AS (SELECT * FROM raw_orders),
stg_customers AS (SELECT * FROM raw_customers),
stg_products AS (SELECT * FROM raw_products),
stg_order_items AS (SELECT * FROM raw_order_items),
stg_stores AS (SELECT * FROM raw_stores),
stg_marketing_campaigns AS (SELECT * FROM raw_campaigns),
stg_weather AS (SELECT * FROM raw_weather),
dim_location_r AS (SELECT CAST(('0x' || substr(md5(CAST(city AS VARCHAR)), 1, 15)) AS BIGINT) AS location_key, city, country FROM locations),
dim_customers AS (SELECT CAST(('0x' || substr(md5(CAST(customer_id AS VARCHAR)), 1, 15)) AS BIGINT) AS customer_key, * FROM raw_customers),
dim_products AS (SELECT CAST(('0x' || substr(md5(CAST(product_id AS VARCHAR)), 1, 15)) AS BIGINT) AS product_key, * FROM raw_products),
dim_stores AS (
    SELECT CAST(('0x' || substr(md5(CAST(s.store_id AS VARCHAR)), 1, 15)) AS BIGINT) AS store_key, s.store_id, s.store_name, l.location_key, s.opened_at
    FROM raw_stores s LEFT JOIN dim_location_r l ON s.city = l.city
),
dim_date_r AS (
    SELECT date_key, date_day, year(date_day) AS year, month(date_day) AS month,
           day(date_day) AS day_of_month, dayofweek(date_day) + 1 AS day_of_week
    FROM dim_date
),
fct_weather AS (
    SELECT l.location_key, w."timestamp", w.temperature_2m, w.relative_humidity_2m, w.precipitation, w.wind_speed_10m
    FROM raw_weather w JOIN dim_location_r l ON w.location = l.city
),
stats AS (
    SELECT avg(CAST(unit_price AS DOUBLE)) AS a, stddev_samp(CAST(unit_price AS DOUBLE)) AS s FROM dim_products WHERE unit_price > 0
),
checks AS (
    SELECT 'stg_locations' AS model, 'not_null' AS "check", 'city' AS "column", (SELECT count(*) FROM stg_locations WHERE "city" IS NULL) AS failures
    UNION ALL
    SELECT 'stg_locations' AS model, 'not_null' AS "check", 'country' AS "column", (SELECT count(*) FROM stg_locations WHERE "country" IS NULL) AS failures
    UNION ALL
    SELECT 'stg_orders' AS model, 'not_null' AS "check", 'order_id' AS "column", (SELECT count(*) FROM stg_orders WHERE "order_id" IS NULL) AS failures
    UNION ALL
    SELECT 'stg_orders' AS model, 'unique' AS "check", 'order_id' AS "column", (SELECT count(*) FROM (SELECT "order_id" FROM stg_orders WHERE "order_id" IS NOT NULL GROUP BY "order_id" HAVING count(*) > 1)) AS failures
    UNION ALL
    SELECT 'stg_orders' AS model, 'not_null' AS "check", 'customer_id' AS "column", (SELECT count(*) FROM stg_orders WHERE "customer_id" IS NULL) AS failures
    UNION ALL
    SELECT 'stg_orders' AS model, 'relationships' AS "check", 'customer_id' AS "column", (SELECT count(*) FROM stg_orders WHERE "customer_id" IS NOT NULL AND "customer_id" NOT IN (SELECT "customer_id" FROM stg_customers WHERE "customer_id" IS NOT NULL)) AS failures
    UNION ALL
    SELECT 'stg_orders' AS model, 'not_null' AS "check", 'store_id' AS "column", (SELECT count(*) FROM stg_orders WHERE "store_id" IS NULL) AS failures
    UNION ALL
    SELECT 'stg_orders' AS model, 'relationships' AS "check", 'store_id' AS "column", (SELECT count(*) FROM stg_orders WHERE "store_id" IS NOT NULL AND "store_id" NOT IN (SELECT "store_id" FROM stg_stores WHERE "store_id" IS NOT NULL)) AS failures
    UNION ALL
    SELECT 'stg_orders' AS model, 'not_null' AS "check", 'order_date' AS "column", (SELECT count(*) FROM stg_orders WHERE "order_date" IS NULL) AS failures
    UNION ALL
    SELECT 'stg_orders' AS model, 'not_null' AS "check", 'status' AS "column", (SELECT count(*) FROM stg_orders WHERE "status" IS NULL) AS failures
    UNION ALL
    SELECT 'stg_customers' AS model, 'not_null' AS "check", 'customer_id' AS "column", (SELECT count(*) FROM stg_customers WHERE "customer_id" IS NULL) AS failures
    UNION ALL
    SELECT 'stg_customers' AS model, 'unique' AS "check", 'customer_id' AS "column", (SELECT count(*) FROM (SELECT "customer_id" FROM stg_customers WHERE "customer_id" IS NOT NULL GROUP BY "customer_id" HAVING count(*) > 1)) AS failures
    UNION ALL
    SELECT 'stg_customers' AS model, 'not_null' AS "check", 'first_name' AS "column", (SELECT count(*) FROM stg_customers WHERE "first_name" IS NULL) AS failures
    UNION ALL
    SELECT 'stg_customers' AS model, 'not_null' AS "check", 'last_name' AS "column", (SELECT count(*) FROM stg_customers WHERE "last_name" IS NULL) AS failures
    UNION ALL
    SELECT 'stg_customers' AS model, 'not_null' AS "check", 'email' AS "column", (SELECT count(*) FROM stg_customers WHERE "email" IS NULL) AS failures
    UNION ALL
    SELECT 'stg_customers' AS model, 'unique' AS "check", 'email' AS "column", (SELECT count(*) FROM (SELECT "email" FROM stg_customers WHERE "email" IS NOT NULL GROUP BY "email" HAVING count(*) > 1)) AS failures
    UNION ALL
    SELECT 'stg_customers' AS model, 'not_null' AS "check", 'city' AS "column", (SELECT count(*) FROM stg_customers WHERE "city" IS NULL) AS failures
    UNION ALL
    SELECT 'stg_customers' AS model, 'not_null' AS "check", 'country' AS "column", (SELECT count(*) FROM stg_customers WHERE "country" IS NULL) AS failures
    UNION ALL
    SELECT 'stg_products' AS model, 'not_null' AS "check", 'product_id' AS "column", (SELECT count(*) FROM stg_products WHERE "product_id" IS NULL) AS failures
    UNION ALL
    SELECT 'stg_products' AS model, 'unique' AS "check", 'product_id' AS "column", (SELECT count(*) FROM (SELECT "product_id" FROM stg_products WHERE "product_id" IS NOT NULL GROUP BY "product_id" HAVING count(*) > 1)) AS failures
    UNION ALL
    SELECT 'stg_products' AS model, 'not_null' AS "check", 'product_name' AS "column", (SELECT count(*) FROM stg_products WHERE "product_name" IS NULL) AS failures
    UNION ALL
    SELECT 'stg_products' AS model, 'unique' AS "check", 'product_name' AS "column", (SELECT count(*) FROM (SELECT "product_name" FROM stg_products WHERE "product_name" IS NOT NULL GROUP BY "product_name" HAVING count(*) > 1)) AS failures
    UNION ALL
    SELECT 'stg_products' AS model, 'not_null' AS "check", 'category' AS "column", (SELECT count(*) FROM stg_products WHERE "category" IS NULL) AS failures
    UNION ALL
    SELECT 'stg_products' AS model, 'not_null' AS "check", 'unit_price' AS "column", (SELECT count(*) FROM stg_products WHERE "unit_price" IS NULL) AS failures
    UNION ALL
    SELECT 'stg_order_items' AS model, 'not_null' AS "check", 'order_item_id' AS "column", (SELECT count(*) FROM stg_order_items WHERE "order_item_id" IS NULL) AS failures
    UNION ALL
    SELECT 'stg_order_items' AS model, 'unique' AS "check", 'order_item_id' AS "column", (SELECT count(*) FROM (SELECT "order_item_id" FROM stg_order_items WHERE "order_item_id" IS NOT NULL GROUP BY "order_item_id" HAVING count(*) > 1)) AS failures
    UNION ALL
    SELECT 'stg_order_items' AS model, 'not_null' AS "check", 'order_id' AS "column", (SELECT count(*) FROM stg_order_items WHERE "order_id" IS NULL) AS failures
    UNION ALL
    SELECT 'stg_order_items' AS model, 'relationships' AS "check", 'order_id' AS "column", (SELECT count(*) FROM stg_order_items WHERE "order_id" IS NOT NULL AND "order_id" NOT IN (SELECT "order_id" FROM stg_orders WHERE "order_id" IS NOT NULL)) AS failures
    UNION ALL
    SELECT 'stg_order_items' AS model, 'not_null' AS "check", 'product_id' AS "column", (SELECT count(*) FROM stg_order_items WHERE "product_id" IS NULL) AS failures
    UNION ALL
    SELECT 'stg_order_items' AS model, 'relationships' AS "check", 'product_id' AS "column", (SELECT count(*) FROM stg_order_items WHERE "product_id" IS NOT NULL AND "product_id" NOT IN (SELECT "product_id" FROM stg_products WHERE "product_id" IS NOT NULL)) AS failures
    UNION ALL
    SELECT 'stg_order_items' AS model, 'not_null' AS "check", 'quantity' AS "column", (SELECT count(*) FROM stg_order_items WHERE "quantity" IS NULL) AS failures
    UNION ALL
    SELECT 'stg_order_items' AS model, 'not_null' AS "check", 'unit_price' AS "column", (SELECT count(*) FROM stg_order_items WHERE "unit_price" IS NULL) AS failures
    UNION ALL
    SELECT 'stg_stores' AS model, 'not_null' AS "check", 'store_id' AS "column", (SELECT count(*) FROM stg_stores WHERE "store_id" IS NULL) AS failures
    UNION ALL
    SELECT 'stg_stores' AS model, 'unique' AS "check", 'store_id' AS "column", (SELECT count(*) FROM (SELECT "store_id" FROM stg_stores WHERE "store_id" IS NOT NULL GROUP BY "store_id" HAVING count(*) > 1)) AS failures
    UNION ALL
    SELECT 'stg_stores' AS model, 'not_null' AS "check", 'store_name' AS "column", (SELECT count(*) FROM stg_stores WHERE "store_name" IS NULL) AS failures
    UNION ALL
    SELECT 'stg_stores' AS model, 'unique' AS "check", 'store_name' AS "column", (SELECT count(*) FROM (SELECT "store_name" FROM stg_stores WHERE "store_name" IS NOT NULL GROUP BY "store_name" HAVING count(*) > 1)) AS failures
    UNION ALL
    SELECT 'stg_stores' AS model, 'not_null' AS "check", 'city' AS "column", (SELECT count(*) FROM stg_stores WHERE "city" IS NULL) AS failures
    UNION ALL
    SELECT 'stg_stores' AS model, 'accepted_values' AS "check", 'city' AS "column", (SELECT count(DISTINCT "city") FROM stg_stores WHERE "city" IS NOT NULL AND "city" NOT IN (SELECT city FROM locations WHERE city IS NOT NULL)) AS failures
    UNION ALL
    SELECT 'stg_stores' AS model, 'not_null' AS "check", 'country' AS "column", (SELECT count(*) FROM stg_stores WHERE "country" IS NULL) AS failures
    UNION ALL
    SELECT 'stg_stores' AS model, 'not_null' AS "check", 'opened_at' AS "column", (SELECT count(*) FROM stg_stores WHERE "opened_at" IS NULL) AS failures
    UNION ALL
    SELECT 'stg_marketing_campaigns' AS model, 'not_null' AS "check", 'campaign_id' AS "column", (SELECT count(*) FROM stg_marketing_campaigns WHERE "campaign_id" IS NULL) AS failures
    UNION ALL
    SELECT 'stg_marketing_campaigns' AS model, 'unique' AS "check", 'campaign_id' AS "column", (SELECT count(*) FROM (SELECT "campaign_id" FROM stg_marketing_campaigns WHERE "campaign_id" IS NOT NULL GROUP BY "campaign_id" HAVING count(*) > 1)) AS failures
    UNION ALL
    SELECT 'stg_marketing_campaigns' AS model, 'not_null' AS "check", 'campaign_name' AS "column", (SELECT count(*) FROM stg_marketing_campaigns WHERE "campaign_name" IS NULL) AS failures
    UNION ALL
    SELECT 'stg_marketing_campaigns' AS model, 'not_null' AS "check", 'channel' AS "column", (SELECT count(*) FROM stg_marketing_campaigns WHERE "channel" IS NULL) AS failures
    UNION ALL
    SELECT 'stg_marketing_campaigns' AS model, 'accepted_values' AS "check", 'channel' AS "column", (SELECT count(DISTINCT "channel") FROM stg_marketing_campaigns WHERE "channel" IS NOT NULL AND "channel" NOT IN ('Email', 'Social Media', 'Google Ads', 'Facebook', 'Instagram', 'TV')) AS failures
    UNION ALL
    SELECT 'stg_marketing_campaigns' AS model, 'not_null' AS "check", 'city' AS "column", (SELECT count(*) FROM stg_marketing_campaigns WHERE "city" IS NULL) AS failures
    UNION ALL
    SELECT 'stg_marketing_campaigns' AS model, 'not_null' AS "check", 'start_date' AS "column", (SELECT count(*) FROM stg_marketing_campaigns WHERE "start_date" IS NULL) AS failures
    UNION ALL
    SELECT 'stg_marketing_campaigns' AS model, 'not_null' AS "check", 'end_date' AS "column", (SELECT count(*) FROM stg_marketing_campaigns WHERE "end_date" IS NULL) AS failures
    UNION ALL
    SELECT 'stg_marketing_campaigns' AS model, 'not_null' AS "check", 'budget' AS "column", (SELECT count(*) FROM stg_marketing_campaigns WHERE "budget" IS NULL) AS failures
    UNION ALL
    SELECT 'stg_marketing_campaigns' AS model, 'not_null' AS "check", 'spend' AS "column", (SELECT count(*) FROM stg_marketing_campaigns WHERE "spend" IS NULL) AS failures
    UNION ALL
    SELECT 'stg_weather' AS model, 'not_null' AS "check", 'location' AS "column", (SELECT count(*) FROM stg_weather WHERE "location" IS NULL) AS failures
    UNION ALL
    SELECT 'stg_weather' AS model, 'accepted_values' AS "check", 'location' AS "column", (SELECT count(DISTINCT "location") FROM stg_weather WHERE "location" IS NOT NULL AND "location" NOT IN (SELECT city FROM locations WHERE city IS NOT NULL)) AS failures
    UNION ALL
    SELECT 'stg_weather' AS model, 'not_null' AS "check", 'timestamp' AS "column", (SELECT count(*) FROM stg_weather WHERE "timestamp" IS NULL) AS failures
    UNION ALL
    SELECT 'stg_weather' AS model, 'not_null' AS "check", 'temperature_2m' AS "column", (SELECT count(*) FROM stg_weather WHERE "temperature_2m" IS NULL) AS failures
    UNION ALL
    SELECT 'stg_weather' AS model, 'not_null' AS "check", 'relative_humidity_2m' AS "column", (SELECT count(*) FROM stg_weather WHERE "relative_humidity_2m" IS NULL) AS failures
    UNION ALL
    SELECT 'stg_weather' AS model, 'not_null' AS "check", 'precipitation' AS "column", (SELECT count(*) FROM stg_weather WHERE "precipitation" IS NULL) AS failures
    UNION ALL
    SELECT 'stg_weather' AS model, 'not_null' AS "check", 'wind_speed_10m' AS "column", (SELECT count(*) FROM stg_weather WHERE "wind_speed_10m" IS NULL) AS failures
    UNION ALL
    SELECT 'dim_location' AS model, 'not_null' AS "check", 'location_key' AS "column", (SELECT count(*) FROM dim_location_r WHERE "location_key" IS NULL) AS failures
    UNION ALL
    SELECT 'dim_location' AS model, 'unique' AS "check", 'location_key' AS "column", (SELECT count(*) FROM (SELECT "location_key" FROM dim_location_r WHERE "location_key" IS NOT NULL GROUP BY "location_key" HAVING count(*) > 1)) AS failures
    UNION ALL
    SELECT 'dim_location' AS model, 'not_null' AS "check", 'city' AS "column", (SELECT count(*) FROM dim_location_r WHERE "city" IS NULL) AS failures
    UNION ALL
    SELECT 'dim_location' AS model, 'unique' AS "check", 'city' AS "column", (SELECT count(*) FROM (SELECT "city" FROM dim_location_r WHERE "city" IS NOT NULL GROUP BY "city" HAVING count(*) > 1)) AS failures
    UNION ALL
    SELECT 'dim_location' AS model, 'not_null' AS "check", 'country' AS "column", (SELECT count(*) FROM dim_location_r WHERE "country" IS NULL) AS failures
    UNION ALL
    SELECT 'dim_campaigns' AS model, 'not_null' AS "check", 'campaign_key' AS "column", (SELECT count(*) FROM dim_campaigns WHERE "campaign_key" IS NULL) AS failures
    UNION ALL
    SELECT 'dim_campaigns' AS model, 'unique' AS "check", 'campaign_key' AS "column", (SELECT count(*) FROM (SELECT "campaign_key" FROM dim_campaigns WHERE "campaign_key" IS NOT NULL GROUP BY "campaign_key" HAVING count(*) > 1)) AS failures
    UNION ALL
    SELECT 'dim_campaigns' AS model, 'not_null' AS "check", 'campaign_id' AS "column", (SELECT count(*) FROM dim_campaigns WHERE "campaign_id" IS NULL) AS failures
    UNION ALL
    SELECT 'dim_campaigns' AS model, 'unique' AS "check", 'campaign_id' AS "column", (SELECT count(*) FROM (SELECT "campaign_id" FROM dim_campaigns WHERE "campaign_id" IS NOT NULL GROUP BY "campaign_id" HAVING count(*) > 1)) AS failures
    UNION ALL
    SELECT 'dim_campaigns' AS model, 'not_null' AS "check", 'campaign_name' AS "column", (SELECT count(*) FROM dim_campaigns WHERE "campaign_name" IS NULL) AS failures
    UNION ALL
    SELECT 'dim_campaigns' AS model, 'not_null' AS "check", 'channel' AS "column", (SELECT count(*) FROM dim_campaigns WHERE "channel" IS NULL) AS failures
    UNION ALL
    SELECT 'dim_campaigns' AS model, 'accepted_values' AS "check", 'channel' AS "column", (SELECT count(DISTINCT "channel") FROM dim_campaigns WHERE "channel" IS NOT NULL AND "channel" NOT IN ('Email', 'Social Media', 'Google Ads', 'Facebook', 'Instagram', 'TV')) AS failures
    UNION ALL
    SELECT 'dim_campaigns' AS model, 'not_null' AS "check", 'location_key' AS "column", (SELECT count(*) FROM dim_campaigns WHERE "location_key" IS NULL) AS failures
    UNION ALL
    SELECT 'dim_campaigns' AS model, 'not_null' AS "check", 'start_date' AS "column", (SELECT count(*) FROM dim_campaigns WHERE "start_date" IS NULL) AS failures
    UNION ALL
    SELECT 'dim_campaigns' AS model, 'not_null' AS "check", 'end_date' AS "column", (SELECT count(*) FROM dim_campaigns WHERE "end_date" IS NULL) AS failures
    UNION ALL
    SELECT 'dim_campaigns' AS model, 'not_null' AS "check", 'budget' AS "column", (SELECT count(*) FROM dim_campaigns WHERE "budget" IS NULL) AS failures
    UNION ALL
    SELECT 'dim_campaigns' AS model, 'accepted_range' AS "check", 'budget' AS "column", (SELECT count(*) FROM dim_campaigns WHERE "budget" < 0) AS failures
    UNION ALL
    SELECT 'dim_campaigns' AS model, 'not_null' AS "check", 'spend' AS "column", (SELECT count(*) FROM dim_campaigns WHERE "spend" IS NULL) AS failures
    UNION ALL
    SELECT 'dim_campaigns' AS model, 'accepted_range' AS "check", 'spend' AS "column", (SELECT count(*) FROM dim_campaigns WHERE "spend" < 0) AS failures
    UNION ALL
    SELECT 'dim_date' AS model, 'not_null' AS "check", 'date_key' AS "column", (SELECT count(*) FROM dim_date_r WHERE "date_key" IS NULL) AS failures
    UNION ALL
    SELECT 'dim_date' AS model, 'unique' AS "check", 'date_key' AS "column", (SELECT count(*) FROM (SELECT "date_key" FROM dim_date_r WHERE "date_key" IS NOT NULL GROUP BY "date_key" HAVING count(*) > 1)) AS failures
    UNION ALL
    SELECT 'dim_date' AS model, 'not_null' AS "check", 'date_day' AS "column", (SELECT count(*) FROM dim_date_r WHERE "date_day" IS NULL) AS failures
    UNION ALL
    SELECT 'dim_date' AS model, 'unique' AS "check", 'date_day' AS "column", (SELECT count(*) FROM (SELECT "date_day" FROM dim_date_r WHERE "date_day" IS NOT NULL GROUP BY "date_day" HAVING count(*) > 1)) AS failures
    UNION ALL
    SELECT 'dim_date' AS model, 'not_null' AS "check", 'year' AS "column", (SELECT count(*) FROM dim_date_r WHERE "year" IS NULL) AS failures
    UNION ALL
    SELECT 'dim_date' AS model, 'not_null' AS "check", 'month' AS "column", (SELECT count(*) FROM dim_date_r WHERE "month" IS NULL) AS failures
    UNION ALL
    SELECT 'dim_date' AS model, 'not_null' AS "check", 'day_of_month' AS "column", (SELECT count(*) FROM dim_date_r WHERE "day_of_month" IS NULL) AS failures
    UNION ALL
    SELECT 'dim_date' AS model, 'not_null' AS "check", 'day_of_week' AS "column", (SELECT count(*) FROM dim_date_r WHERE "day_of_week" IS NULL) AS failures
    UNION ALL
    SELECT 'dim_stores' AS model, 'not_null' AS "check", 'store_key' AS "column", (SELECT count(*) FROM dim_stores WHERE "store_key" IS NULL) AS failures
    UNION ALL
    SELECT 'dim_stores' AS model, 'unique' AS "check", 'store_key' AS "column", (SELECT count(*) FROM (SELECT "store_key" FROM dim_stores WHERE "store_key" IS NOT NULL GROUP BY "store_key" HAVING count(*) > 1)) AS failures
    UNION ALL
    SELECT 'dim_stores' AS model, 'not_null' AS "check", 'store_id' AS "column", (SELECT count(*) FROM dim_stores WHERE "store_id" IS NULL) AS failures
    UNION ALL
    SELECT 'dim_stores' AS model, 'unique' AS "check", 'store_id' AS "column", (SELECT count(*) FROM (SELECT "store_id" FROM dim_stores WHERE "store_id" IS NOT NULL GROUP BY "store_id" HAVING count(*) > 1)) AS failures
    UNION ALL
    SELECT 'dim_stores' AS model, 'not_null' AS "check", 'store_name' AS "column", (SELECT count(*) FROM dim_stores WHERE "store_name" IS NULL) AS failures
    UNION ALL
    SELECT 'dim_stores' AS model, 'unique' AS "check", 'store_name' AS "column", (SELECT count(*) FROM (SELECT "store_name" FROM dim_stores WHERE "store_name" IS NOT NULL GROUP BY "store_name" HAVING count(*) > 1)) AS failures
    UNION ALL
    SELECT 'dim_stores' AS model, 'not_null' AS "check", 'location_key' AS "column", (SELECT count(*) FROM dim_stores WHERE "location_key" IS NULL) AS failures
    UNION ALL
    SELECT 'dim_stores' AS model, 'not_null' AS "check", 'opened_at' AS "column", (SELECT count(*) FROM dim_stores WHERE "opened_at" IS NULL) AS failures
    UNION ALL
    SELECT 'dim_products' AS model, 'not_null' AS "check", 'product_key' AS "column", (SELECT count(*) FROM dim_products WHERE "product_key" IS NULL) AS failures
    UNION ALL
    SELECT 'dim_products' AS model, 'unique' AS "check", 'product_key' AS "column", (SELECT count(*) FROM (SELECT "product_key" FROM dim_products WHERE "product_key" IS NOT NULL GROUP BY "product_key" HAVING count(*) > 1)) AS failures
    UNION ALL
    SELECT 'dim_products' AS model, 'not_null' AS "check", 'product_id' AS "column", (SELECT count(*) FROM dim_products WHERE "product_id" IS NULL) AS failures
    UNION ALL
    SELECT 'dim_products' AS model, 'unique' AS "check", 'product_id' AS "column", (SELECT count(*) FROM (SELECT "product_id" FROM dim_products WHERE "product_id" IS NOT NULL GROUP BY "product_id" HAVING count(*) > 1)) AS failures
    UNION ALL
    SELECT 'dim_products' AS model, 'not_null' AS "check", 'product_name' AS "column", (SELECT count(*) FROM dim_products WHERE "product_name" IS NULL) AS failures
    UNION ALL
    SELECT 'dim_products' AS model, 'not_null' AS "check", 'category' AS "column", (SELECT count(*) FROM dim_products WHERE "category" IS NULL) AS failures
    UNION ALL
    SELECT 'dim_products' AS model, 'not_null' AS "check", 'unit_price' AS "column", (SELECT count(*) FROM dim_products WHERE "unit_price" IS NULL) AS failures
    UNION ALL
    SELECT 'dim_customers' AS model, 'not_null' AS "check", 'customer_key' AS "column", (SELECT count(*) FROM dim_customers WHERE "customer_key" IS NULL) AS failures
    UNION ALL
    SELECT 'dim_customers' AS model, 'unique' AS "check", 'customer_key' AS "column", (SELECT count(*) FROM (SELECT "customer_key" FROM dim_customers WHERE "customer_key" IS NOT NULL GROUP BY "customer_key" HAVING count(*) > 1)) AS failures
    UNION ALL
    SELECT 'dim_customers' AS model, 'not_null' AS "check", 'customer_id' AS "column", (SELECT count(*) FROM dim_customers WHERE "customer_id" IS NULL) AS failures
    UNION ALL
    SELECT 'dim_customers' AS model, 'unique' AS "check", 'customer_id' AS "column", (SELECT count(*) FROM (SELECT "customer_id" FROM dim_customers WHERE "customer_id" IS NOT NULL GROUP BY "customer_id" HAVING count(*) > 1)) AS failures
    UNION ALL
    SELECT 'dim_customers' AS model, 'not_null' AS "check", 'first_name' AS "column", (SELECT count(*) FROM dim_customers WHERE "first_name" IS NULL) AS failures
    UNION ALL
    SELECT 'dim_customers' AS model, 'not_null' AS "check", 'last_name' AS "column", (SELECT count(*) FROM dim_customers WHERE "last_name" IS NULL) AS failures
    UNION ALL
    SELECT 'dim_customers' AS model, 'not_null' AS "check", 'email' AS "column", (SELECT count(*) FROM dim_customers WHERE "email" IS NULL) AS failures
    UNION ALL
    SELECT 'dim_customers' AS model, 'unique' AS "check", 'email' AS "column", (SELECT count(*) FROM (SELECT "email" FROM dim_customers WHERE "email" IS NOT NULL GROUP BY "email" HAVING count(*) > 1)) AS failures
    UNION ALL
    SELECT 'dim_customers' AS model, 'not_null' AS "check", 'city' AS "column", (SELECT count(*) FROM dim_customers WHERE "city" IS NULL) AS failures
    UNION ALL
    SELECT 'dim_customers' AS model, 'not_null' AS "check", 'country' AS "column", (SELECT count(*) FROM dim_customers WHERE "country" IS NULL) AS failures
    UNION ALL
    SELECT 'fct_weather' AS model, 'not_null' AS "check", 'location_key' AS "column", (SELECT count(*) FROM fct_weather WHERE "location_key" IS NULL) AS failures
    UNION ALL
    SELECT 'fct_weather' AS model, 'not_null' AS "check", 'timestamp' AS "column", (SELECT count(*) FROM fct_weather WHERE "timestamp" IS NULL) AS failures
    UNION ALL
    SELECT 'fct_weather' AS model, 'not_null' AS "check", 'temperature_2m' AS "column", (SELECT count(*) FROM fct_weather WHERE "temperature_2m" IS NULL) AS failures
    UNION ALL
    SELECT 'fct_weather' AS model, 'not_null' AS "check", 'relative_humidity_2m' AS "column", (SELECT count(*) FROM fct_weather WHERE "relative_humidity_2m" IS NULL) AS failures
    UNION ALL
    SELECT 'fct_weather' AS model, 'accepted_range' AS "check", 'relative_humidity_2m' AS "column", (SELECT count(*) FROM fct_weather WHERE "relative_humidity_2m" < 0 OR "relative_humidity_2m" > 100) AS failures
    UNION ALL
    SELECT 'fct_weather' AS model, 'not_null' AS "check", 'precipitation' AS "column", (SELECT count(*) FROM fct_weather WHERE "precipitation" IS NULL) AS failures
    UNION ALL
    SELECT 'fct_weather' AS model, 'not_null' AS "check", 'wind_speed_10m' AS "column", (SELECT count(*) FROM fct_weather WHERE "wind_speed_10m" IS NULL) AS failures
    UNION ALL
    SELECT 'fct_orders' AS model, 'not_null' AS "check", 'order_item_id' AS "column", (SELECT count(*) FROM fct_orders WHERE "order_item_id" IS NULL) AS failures
    UNION ALL
    SELECT 'fct_orders' AS model, 'unique' AS "check", 'order_item_id' AS "column", (SELECT count(*) FROM (SELECT "order_item_id" FROM fct_orders WHERE "order_item_id" IS NOT NULL GROUP BY "order_item_id" HAVING count(*) > 1)) AS failures
    UNION ALL
    SELECT 'fct_orders' AS model, 'not_null' AS "check", 'order_id' AS "column", (SELECT count(*) FROM fct_orders WHERE "order_id" IS NULL) AS failures
    UNION ALL
    SELECT 'fct_orders' AS model, 'not_null' AS "check", 'customer_key' AS "column", (SELECT count(*) FROM fct_orders WHERE "customer_key" IS NULL) AS failures
    UNION ALL
    SELECT 'fct_orders' AS model, 'relationships' AS "check", 'customer_key' AS "column", (SELECT count(*) FROM fct_orders WHERE "customer_key" IS NOT NULL AND "customer_key" NOT IN (SELECT "customer_key" FROM dim_customers WHERE "customer_key" IS NOT NULL)) AS failures
    UNION ALL
    SELECT 'fct_orders' AS model, 'not_null' AS "check", 'product_key' AS "column", (SELECT count(*) FROM fct_orders WHERE "product_key" IS NULL) AS failures
    UNION ALL
    SELECT 'fct_orders' AS model, 'relationships' AS "check", 'product_key' AS "column", (SELECT count(*) FROM fct_orders WHERE "product_key" IS NOT NULL AND "product_key" NOT IN (SELECT "product_key" FROM dim_products WHERE "product_key" IS NOT NULL)) AS failures
    UNION ALL
    SELECT 'fct_orders' AS model, 'not_null' AS "check", 'store_key' AS "column", (SELECT count(*) FROM fct_orders WHERE "store_key" IS NULL) AS failures
    UNION ALL
    SELECT 'fct_orders' AS model, 'relationships' AS "check", 'store_key' AS "column", (SELECT count(*) FROM fct_orders WHERE "store_key" IS NOT NULL AND "store_key" NOT IN (SELECT "store_key" FROM dim_stores WHERE "store_key" IS NOT NULL)) AS failures
    UNION ALL
    SELECT 'fct_orders' AS model, 'not_null' AS "check", 'date_key' AS "column", (SELECT count(*) FROM fct_orders WHERE "date_key" IS NULL) AS failures
    UNION ALL
    SELECT 'fct_orders' AS model, 'relationships' AS "check", 'date_key' AS "column", (SELECT count(*) FROM fct_orders WHERE "date_key" IS NOT NULL AND "date_key" NOT IN (SELECT "date_key" FROM dim_date_r WHERE "date_key" IS NOT NULL)) AS failures
    UNION ALL
    SELECT 'fct_orders' AS model, 'not_null' AS "check", 'quantity' AS "column", (SELECT count(*) FROM fct_orders WHERE "quantity" IS NULL) AS failures
    UNION ALL
    SELECT 'fct_orders' AS model, 'accepted_range' AS "check", 'quantity' AS "column", (SELECT count(*) FROM fct_orders WHERE "quantity" < 1) AS failures
    UNION ALL
    SELECT 'fct_orders' AS model, 'not_null' AS "check", 'unit_price' AS "column", (SELECT count(*) FROM fct_orders WHERE "unit_price" IS NULL) AS failures
    UNION ALL
    SELECT 'fct_orders' AS model, 'not_null' AS "check", 'sales_amount' AS "column", (SELECT count(*) FROM fct_orders WHERE "sales_amount" IS NULL) AS failures
    UNION ALL
    SELECT 'dim_campaigns', 'check_campaign_dates', NULL, (SELECT count(*) FROM dim_campaigns WHERE start_date > end_date)
    UNION ALL
    SELECT 'dim_campaigns', 'check_campaign_budget', NULL, (SELECT count(*) FROM dim_campaigns WHERE spend > budget)
    UNION ALL
    SELECT 'dim_campaigns', 'check_campaign_duration', NULL, (SELECT count(*) FROM dim_campaigns WHERE end_date - start_date > 90)
    UNION ALL
    SELECT 'fct_orders', 'check_order_before_signup', NULL, (SELECT count(*) FROM fct_orders o JOIN dim_customers c ON o.customer_key = c.customer_key WHERE c.created_at > o.order_date)
    UNION ALL
    SELECT 'fct_orders', 'check_future_orders', NULL, (SELECT count(*) FROM fct_orders WHERE order_date > current_timestamp)
    UNION ALL
    SELECT 'dim_products', 'check_price_outliers', NULL, (SELECT count(*) FROM dim_products p, stats WHERE (CAST(p.unit_price AS DOUBLE) - stats.a) / nullif(stats.s, 0) > 3)
)
SELECT model, "check", "column", CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN "check" = 'check_price_outliers' THEN 'warn' ELSE 'error' END AS status
FROM checks
