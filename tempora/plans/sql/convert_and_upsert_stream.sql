-- convert_and_upsert_stream
WITH ra AS (
  SELECT * FROM rate_feed WHERE r_currency IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r_seq ORDER BY r_seq) = 1
),
last_msg AS (
  SELECT * FROM order_feed
  QUALIFY row_number() OVER (PARTITION BY o_order_no ORDER BY o_seq DESC) = 1
),
changes AS (
  SELECT o.o_order_no AS order_no, o.o_currency AS currency, o.o_amount AS amount,
         CAST(CAST(o.o_amount AS BIGINT) * ra.r_rate // 100 AS INTEGER) AS rmb_amount, o.o_time
  FROM last_msg o ASOF LEFT JOIN ra ON o.o_currency = ra.r_currency AND o.o_seq > ra.r_seq
  WHERE length(o.o_order_no) <= 64 AND (o.o_currency IS NULL OR length(o.o_currency) <= 32)
)
SELECT * FROM order_result_store WHERE order_no NOT IN (SELECT order_no FROM changes)
UNION ALL SELECT order_no, currency, amount, rmb_amount, o_time FROM changes
