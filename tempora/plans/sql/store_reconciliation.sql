-- store_reconciliation
WITH v AS (
  SELECT * FROM rate_feed
  WHERE r_currency IS NOT NULL AND r_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r_currency, r_time ORDER BY r_seq DESC) = 1
), last_msg AS (
  SELECT * FROM order_feed
  QUALIFY row_number() OVER (PARTITION BY o_order_no ORDER BY o_seq DESC) = 1
), fresh AS (
  SELECT o.o_order_no AS order_no, o.o_currency AS currency, o.o_amount AS amount,
         CAST(CAST(o.o_amount AS BIGINT) * v.r_rate // 100 AS INTEGER) AS rmb_amount, o.o_time
  FROM last_msg o ASOF LEFT JOIN v ON o.o_currency = v.r_currency AND o.o_time >= v.r_time
)
SELECT s.order_no, s.currency AS old_currency, f.currency AS new_currency, s.amount AS old_amount, f.amount AS new_amount,
       s.rmb_amount AS old_rmb_amount, f.rmb_amount AS new_rmb_amount, s.o_time AS old_o_time, f.o_time AS new_o_time
FROM order_result_store s JOIN fresh f ON s.order_no = f.order_no
WHERE s.currency IS DISTINCT FROM f.currency OR s.amount IS DISTINCT FROM f.amount
   OR s.rmb_amount IS DISTINCT FROM f.rmb_amount OR s.o_time IS DISTINCT FROM f.o_time
