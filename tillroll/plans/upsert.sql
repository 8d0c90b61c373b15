-- The second customer extract merged into the first on customer_id.
WITH times AS (SELECT DISTINCT extracted_at FROM shop_customers ORDER BY extracted_at LIMIT 2),
t1 AS (SELECT * FROM shop_customers WHERE extracted_at = (SELECT min(extracted_at) FROM times)),
t2 AS (SELECT DISTINCT * FROM shop_customers WHERE extracted_at = (SELECT max(extracted_at) FROM times)
       AND (SELECT count(*) FROM times) = 2)
SELECT * FROM t1 WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM t2 WHERE customer_id IS NOT NULL)
UNION ALL
SELECT * FROM t2
