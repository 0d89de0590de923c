-- convert_and_append_stream
WITH ra AS (
  SELECT * FROM rate_feed WHERE r_currency IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r_seq ORDER BY r_seq) = 1
)
SELECT o.o_order_no AS order_no, o.o_currency AS currency, CAST(o.o_amount AS FLOAT) AS amount,
       CAST(CAST(CAST(o.o_amount AS BIGINT) * ra.r_rate // 100 AS INTEGER) AS FLOAT) AS rmb_amount, o.o_time AS time
FROM order_feed o ASOF JOIN ra ON o.o_currency = ra.r_currency AND o.o_seq > ra.r_seq
WHERE length(o.o_order_no) <= 64 AND length(o.o_currency) <= 32
