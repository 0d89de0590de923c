-- rate_version_usage
WITH v AS (
  SELECT * FROM rate_feed
  WHERE r_currency IS NOT NULL AND r_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r_currency, r_time ORDER BY r_seq DESC) = 1
), msgs AS (
  SELECT * FROM order_feed
  QUALIFY row_number() OVER (PARTITION BY o_seq ORDER BY o_seq) = 1
),
j AS (
  SELECT v.r_currency, v.r_seq, v.r_time, v.r_rate, o.o_amount,
         CAST(CAST(o.o_amount AS BIGINT) * v.r_rate // 100 AS INTEGER) AS rmb
  FROM msgs o ASOF JOIN v ON o.o_currency = v.r_currency AND o.o_time >= v.r_time
)
SELECT r_currency, r_seq, r_time, r_rate, count(*) AS n_orders,
       sum(o_amount)::BIGINT AS amount_total, sum(rmb)::BIGINT AS rmb_total
FROM j GROUP BY ALL
