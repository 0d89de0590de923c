-- price_deduped_orders
WITH v AS (
  SELECT * FROM rate_feed
  WHERE r_currency IS NOT NULL AND r_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r_currency, r_time ORDER BY r_seq DESC) = 1
), last_msg AS (
  SELECT * FROM order_feed
  QUALIFY row_number() OVER (PARTITION BY o_order_no ORDER BY o_seq DESC) = 1
)
SELECT o.o_order_no AS order_no, o.o_currency AS currency, o.o_amount AS amount,
       CAST(CAST(o.o_amount AS BIGINT) * v.r_rate // 100 AS INTEGER) AS rmb_amount, o.o_time
FROM last_msg o ASOF LEFT JOIN v ON o.o_currency = v.r_currency AND o.o_time >= v.r_time
