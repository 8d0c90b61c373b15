-- Highest updated_at of each order extract.
SELECT extracted_at, max(updated_at) AS high_water FROM shop_orders GROUP BY extracted_at
