-- unmatched_orders
WITH v AS (
  SELECT * FROM rate_feed
  WHERE r_currency IS NOT NULL AND r_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r_currency, r_time ORDER BY r_seq DESC) = 1
), msgs AS (
  SELECT * FROM order_feed
  QUALIFY row_number() OVER (PARTITION BY o_seq ORDER BY o_seq) = 1
),
first_rate AS (SELECT r_currency, min(r_time) AS first_rate_time FROM v GROUP BY r_currency),
j AS (
  SELECT o.*, v.r_seq FROM msgs o ASOF LEFT JOIN v ON o.o_currency = v.r_currency AND o.o_time >= v.r_time
)
SELECT j.o_seq, j.o_order_no, j.o_currency, j.o_time,
       CASE WHEN j.o_currency IS NULL THEN 'null_currency'
            WHEN j.o_time IS NULL THEN 'null_time'
            WHEN f.first_rate_time IS NULL THEN 'no_rate_for_currency'
            ELSE 'before_first_rate' END AS reason,
       f.first_rate_time
FROM j LEFT JOIN first_rate f ON j.o_currency = f.r_currency
WHERE j.r_seq IS NULL
