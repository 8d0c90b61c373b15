-- Only the newest order extract remains.
SELECT * FROM shop_orders WHERE extracted_at = (SELECT max(extracted_at) FROM shop_orders)
