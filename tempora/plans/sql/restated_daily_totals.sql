-- restated_daily_totals
WITH views AS (
  SELECT 'reported' AS seen, TIMESTAMPTZ '2026-03-05 00:00:00+00' AS until
  UNION ALL SELECT 'current', TIMESTAMPTZ 'infinity'
), v AS (
  SELECT seen, rate_feed.* FROM rate_feed JOIN views ON r_arrived_at < until
  WHERE r_currency IS NOT NULL AND r_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY seen, r_currency, r_time ORDER BY r_seq DESC) = 1
), last_msg AS (
  SELECT seen, order_feed.* FROM order_feed JOIN views ON o_arrived_at < until
  QUALIFY row_number() OVER (PARTITION BY seen, o_order_no ORDER BY o_seq DESC) = 1
), priced AS (
  SELECT o.seen, o_currency AS currency, CAST(timezone('UTC', o_time) AS DATE) AS day, CAST(o_amount AS BIGINT) * r_rate // 100 AS rmb
  FROM (SELECT * FROM last_msg WHERE o_time IS NOT NULL AND o_currency IS NOT NULL) o
  ASOF LEFT JOIN v ON o.seen = v.seen AND o_currency = r_currency AND o_time >= r_time
)
SELECT currency, day, count(*) FILTER (seen = 'reported') AS reported_orders, count(*) FILTER (seen = 'current') AS current_orders,
       coalesce(sum(rmb) FILTER (seen = 'reported'), 0)::BIGINT AS reported_rmb,
       coalesce(sum(rmb) FILTER (seen = 'current'), 0)::BIGINT AS current_rmb,
       current_rmb - reported_rmb AS change_rmb
FROM priced WHERE day < DATE '2026-03-05' GROUP BY ALL
