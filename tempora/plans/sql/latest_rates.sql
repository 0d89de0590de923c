-- latest_rates
WITH cur AS (
  SELECT * FROM rate_feed
  WHERE r_currency IS NOT NULL AND r_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r_currency ORDER BY r_time DESC, r_seq DESC) = 1
)
SELECT r_currency, r_rate, r_time, r_seq FROM cur
