-- stream_unpriced_orders
SELECT o.o_order_no, o.o_currency, o.o_amount, o.o_time, o.o_seq
FROM order_feed o
WHERE NOT EXISTS (SELECT 1 FROM rate_feed r WHERE r.r_currency = o.o_currency AND r.r_seq < o.o_seq)
