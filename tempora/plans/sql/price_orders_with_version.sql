-- price_orders_with_version
WITH v AS (
  SELECT * FROM rate_feed
  WHERE r_currency IS NOT NULL AND r_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r_currency, r_time ORDER BY r_seq DESC) = 1
), msgs AS (
  SELECT * FROM order_feed
  QUALIFY row_number() OVER (PARTITION BY o_seq ORDER BY o_seq) = 1
)
SELECT o.o_seq, o.o_order_no, o.o_currency, o.o_amount, o.o_time, v.r_seq, v.r_time, v.r_rate,
       CAST(CAST(o.o_amount AS BIGINT) * v.r_rate // 100 AS INTEGER) AS rmb_amount,
       CAST((epoch_us(o.o_time) - epoch_us(v.r_time)) // 1000000 AS BIGINT) AS rate_age_seconds
FROM msgs o ASOF LEFT JOIN v ON o.o_currency = v.r_currency AND o.o_time >= v.r_time
