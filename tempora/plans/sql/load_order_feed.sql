-- load_order_feed
SELECT * FROM order_feed
