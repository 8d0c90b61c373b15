-- Every order-item extract appended as it is.
SELECT * FROM shop_order_items
