-- hourly_rmb_totals_stream
WITH msgs AS (
  SELECT *, max(o_time) OVER (ORDER BY o_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen,
         time_bucket(INTERVAL 1 HOUR, o_time) AS hour
  FROM (SELECT DISTINCT * FROM order_feed)
), counted AS (
  SELECT * FROM msgs
  WHERE o_time IS NOT NULL AND o_currency IS NOT NULL
    AND (seen IS NULL OR hour + INTERVAL 1 HOUR > seen - INTERVAL 1 HOUR)
  QUALIFY row_number() OVER (PARTITION BY hour, o_order_no ORDER BY o_seq DESC) = 1
), r AS (
  SELECT DISTINCT r_currency, r_seq, r_rate FROM rate_feed WHERE r_currency IS NOT NULL
)
SELECT o_currency AS currency, hour, count(*) AS n_orders, sum(CAST(o_amount AS BIGINT) * r_rate // 100)::BIGINT AS rmb_total
FROM counted ASOF LEFT JOIN r ON o_currency = r_currency AND o_seq > r_seq
GROUP BY ALL
