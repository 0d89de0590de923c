-- rmb_totals_by_currency_day
WITH v AS (
  SELECT * FROM rate_feed
  WHERE r_currency IS NOT NULL AND r_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r_currency, r_time ORDER BY r_seq DESC) = 1
), last_msg AS (
  SELECT * FROM order_feed
  QUALIFY row_number() OVER (PARTITION BY o_order_no ORDER BY o_seq DESC) = 1
),
j AS (
  SELECT o.o_currency, o.o_time, CAST(CAST(o.o_amount AS BIGINT) * v.r_rate // 100 AS INTEGER) AS rmb
  FROM (SELECT * FROM last_msg WHERE o_time IS NOT NULL AND o_currency IS NOT NULL) o
  ASOF LEFT JOIN v ON o.o_currency = v.r_currency AND o.o_time >= v.r_time
)
SELECT o_currency AS currency, CAST(timezone('UTC', o_time) AS DATE) AS day, count(*) AS n_orders,
       count(rmb) AS n_priced, sum(rmb)::BIGINT AS rmb_total
FROM j GROUP BY ALL
