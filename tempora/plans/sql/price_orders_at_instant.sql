-- price_orders_at_instant
WITH snap AS (
  SELECT * FROM rate_feed
  WHERE r_currency IS NOT NULL AND r_time IS NOT NULL AND r_time <= TIMESTAMPTZ '2026-03-09 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY r_currency ORDER BY r_time DESC, r_seq DESC) = 1
)
SELECT o.o_order_no AS order_no, o.o_currency AS currency, o.o_amount AS amount,
       CAST(CAST(o.o_amount AS BIGINT) * snap.r_rate // 100 AS INTEGER) AS rmb_amount, o.o_time
FROM order_feed o LEFT JOIN snap ON o.o_currency = snap.r_currency
