-- stream_price_arrival_left
WITH ra AS (
  SELECT * FROM rate_feed WHERE r_currency IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r_seq ORDER BY r_seq) = 1
)
SELECT o.o_order_no, o.o_currency, o.o_amount, CAST(CAST(o.o_amount AS BIGINT) * ra.r_rate // 100 AS INTEGER) AS r_rmb_amount, o.o_time
FROM order_feed o ASOF LEFT JOIN ra ON o.o_currency = ra.r_currency AND o.o_seq > ra.r_seq
