-- price_orders_inner
WITH v AS (
  SELECT * FROM rate_feed
  WHERE r_currency IS NOT NULL AND r_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r_currency, r_time ORDER BY r_seq DESC) = 1
)
SELECT o.o_order_no, o.o_currency, o.o_amount, CAST(CAST(o.o_amount AS BIGINT) * v.r_rate // 100 AS INTEGER) AS r_rmb_amount, o.o_time
FROM order_feed o ASOF JOIN v ON o.o_currency = v.r_currency AND o.o_time >= v.r_time
