-- conform_to_order_result
WITH v AS (
  SELECT * FROM rate_feed
  WHERE r_currency IS NOT NULL AND r_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r_currency, r_time ORDER BY r_seq DESC) = 1
)
SELECT o.o_order_no AS order_no, o.o_currency AS currency, CAST(0 AS FLOAT) AS amount,
       CAST(CAST(CAST(o.o_amount AS BIGINT) * v.r_rate // 100 AS INTEGER) AS FLOAT) AS rmb_amount, o.o_time AS time
FROM order_feed o ASOF JOIN v ON o.o_currency = v.r_currency AND o.o_time >= v.r_time
WHERE length(o.o_order_no) <= 64 AND length(o.o_currency) <= 32
