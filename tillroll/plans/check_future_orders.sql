-- Fact rows dated after the current time.
WITH orders_start AS (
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
dim_location AS (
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
    JOIN (SELECT s.store_id FROM raw_stores s LEFT JOIN dim_location l ON s.city = l.city) s ON o.store_id = s.store_id
    JOIN dim_date d ON CAST(timezone('UTC', o.order_date) AS DATE) = d.date_day
)
SELECT order_id, order_date FROM fct_orders WHERE order_date > current_timestamp
