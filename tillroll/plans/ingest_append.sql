-- Every order extract appended as it is.
SELECT * FROM shop_orders
