-- arrival_vs_event_price
WITH v AS (
  SELECT * FROM rate_feed
  WHERE r_currency IS NOT NULL AND r_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r_currency, r_time ORDER BY r_seq DESC) = 1
), msgs AS (
  SELECT * FROM order_feed
  QUALIFY row_number() OVER (PARTITION BY o_seq ORDER BY o_seq) = 1
),
ra AS (SELECT * FROM rate_feed WHERE r_currency IS NOT NULL QUALIFY row_number() OVER (PARTITION BY r_seq ORDER BY r_seq) = 1),
ev AS (
  SELECT o.*, v.r_seq AS event_r_seq, CAST(CAST(o.o_amount AS BIGINT) * v.r_rate // 100 AS INTEGER) AS event_rmb_amount
  FROM msgs o ASOF LEFT JOIN v ON o.o_currency = v.r_currency AND o.o_time >= v.r_time
),
ar AS (
  SELECT ev.*, ra.r_seq AS arrival_r_seq, CAST(CAST(ev.o_amount AS BIGINT) * ra.r_rate // 100 AS INTEGER) AS arrival_rmb_amount
  FROM ev ASOF LEFT JOIN ra ON ev.o_currency = ra.r_currency AND ev.o_seq > ra.r_seq
)
SELECT o_seq, o_order_no, o_currency, arrival_r_seq, arrival_rmb_amount, event_r_seq, event_rmb_amount
FROM ar WHERE arrival_rmb_amount IS DISTINCT FROM event_rmb_amount
