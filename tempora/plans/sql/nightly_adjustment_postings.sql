-- nightly_adjustment_postings
WITH night AS (
  SELECT CAST(unnest(generate_series(DATE '2026-03-03', DATE '2026-03-10', INTERVAL 1 DAY)) AS TIMESTAMPTZ) AS posted_at
), seen AS (
  SELECT n.posted_at, o.* FROM night n JOIN order_feed o ON o.o_arrived_at < n.posted_at
  QUALIFY row_number() OVER (PARTITION BY n.posted_at, o.o_order_no ORDER BY o.o_seq DESC) = 1
), v AS (
  SELECT n.posted_at, r.* FROM night n JOIN rate_feed r ON r.r_arrived_at < n.posted_at
  WHERE r_currency IS NOT NULL AND r_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY n.posted_at, r_currency, r_time ORDER BY r_seq DESC) = 1
), valued AS (
  SELECT s.posted_at, s.o_order_no AS order_no, s.o_seq,
         coalesce(CAST(s.o_amount AS BIGINT) * v.r_rate // 100, 0) AS value
  FROM seen s ASOF LEFT JOIN v ON s.posted_at = v.posted_at AND s.o_currency = v.r_currency AND s.o_time >= v.r_time
), steps AS (
  SELECT *, lag(value) OVER w AS old_value, lag(o_seq) OVER w AS old_seq
  FROM valued WINDOW w AS (PARTITION BY order_no ORDER BY posted_at)
)
SELECT posted_at, order_no, CAST(value - coalesce(old_value, 0) AS BIGINT) AS rmb_posted,
       CASE WHEN old_seq IS NULL THEN 'new' WHEN old_seq <> o_seq THEN 'amended' ELSE 'late_rate' END AS reason
FROM steps WHERE value <> coalesce(old_value, 0)
