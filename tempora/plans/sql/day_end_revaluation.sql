-- day_end_revaluation
WITH v AS (
  SELECT * FROM rate_feed
  WHERE r_currency IS NOT NULL AND r_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r_currency, r_time ORDER BY r_seq DESC) = 1
), last_msg AS (
  SELECT * FROM order_feed QUALIFY row_number() OVER (PARTITION BY o_order_no ORDER BY o_seq DESC) = 1
), booked AS (
  SELECT o_currency, o_time, o_amount, CAST(o_amount AS BIGINT) * r_rate // 100 AS rmb
  FROM last_msg ASOF JOIN v ON o_currency = r_currency AND o_time >= r_time
  WHERE o_amount IS NOT NULL AND r_rate IS NOT NULL
), closes AS (
  SELECT CAST(DATE '2026-03-02' + CAST(i AS INTEGER) AS DATE) AS day,
         TIMESTAMPTZ '2026-03-03 00:00:00+00' + to_days(CAST(i AS INTEGER)) AS closes_at
  FROM range(7) t(i)
), sums AS (
  SELECT o_currency, day, closes_at, sum(o_amount)::BIGINT AS balance, sum(rmb)::BIGINT AS booked_rmb
  FROM booked JOIN closes ON o_time < closes_at GROUP BY ALL
)
SELECT o_currency AS currency, day, balance, booked_rmb, r_rate AS closing_rate,
       CAST(CAST(balance AS HUGEINT) * r_rate // 100 AS BIGINT) AS closing_rmb,
       CAST(CAST(balance AS HUGEINT) * r_rate // 100 AS BIGINT) - booked_rmb AS gain_rmb
FROM sums ASOF LEFT JOIN v ON o_currency = r_currency AND closes_at >= r_time
