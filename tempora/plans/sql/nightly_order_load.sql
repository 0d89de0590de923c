-- nightly_order_load
WITH v AS (
  SELECT * FROM rate_feed
  WHERE r_currency IS NOT NULL AND r_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r_currency, r_time ORDER BY r_seq DESC) = 1
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY o_seq) > 1 AS again,
         o_currency IS NULL OR o_currency NOT IN (SELECT currency_code FROM currencies)
           OR o_time IS NULL OR o_amount IS NULL OR length(o_order_no) > 64 AS unfit
  FROM order_feed
), ranked AS (
  SELECT *, max(o_seq) FILTER (NOT unfit) OVER (PARTITION BY o_order_no) AS last_clean FROM numbered
), priced AS (
  SELECT k.*, CAST(o_amount AS BIGINT) * r_rate // 100 AS rmb
  FROM ranked k ASOF LEFT JOIN v ON o_currency = r_currency AND o_time >= r_time
), judged AS (
  SELECT *, CASE WHEN again THEN 'redelivered' WHEN unfit THEN 'quarantined' WHEN last_clean > o_seq THEN 'superseded'
                 WHEN rmb IS NOT NULL THEN 'priced' ELSE 'unpriced' END AS outcome
  FROM priced
)
SELECT CAST(timezone('UTC', o_arrived_at) AS DATE) AS arrival_day, outcome, count(*) AS n_rows,
       (sum(rmb) FILTER (outcome = 'priced'))::BIGINT AS rmb_total
FROM judged GROUP BY ALL
