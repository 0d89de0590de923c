-- rate_spike_report
WITH v AS (
  SELECT * FROM rate_feed
  WHERE r_currency IS NOT NULL AND r_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r_currency, r_time ORDER BY r_seq DESC) = 1
),
n AS (
  SELECT r_currency, r_time AS valid_from, lead(r_time) OVER w AS valid_to, r_seq, r_rate,
         lag(r_rate) OVER w AS prev_rate, lead(r_rate) OVER w AS next_rate,
         row_number() OVER w AS rn, count(*) OVER (PARTITION BY r_currency) AS cnt
  FROM v WINDOW w AS (PARTITION BY r_currency ORDER BY r_time)
)
SELECT r_currency, valid_from, valid_to, r_seq, r_rate, prev_rate, next_rate
FROM n
WHERE rn > 1 AND rn < cnt AND prev_rate > 0 AND next_rate > 0
  AND CAST(r_rate AS BIGINT) >= 5 * CAST(prev_rate AS BIGINT)
  AND CAST(r_rate AS BIGINT) >= 5 * CAST(next_rate AS BIGINT)
