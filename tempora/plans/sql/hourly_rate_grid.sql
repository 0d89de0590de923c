-- hourly_rate_grid
WITH v AS (
  SELECT * FROM rate_feed
  WHERE r_currency IS NOT NULL AND r_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r_currency, r_time ORDER BY r_seq DESC) = 1
),
hours AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-02 00:00:00+00', TIMESTAMPTZ '2026-03-08 23:00:00+00', INTERVAL 1 HOUR)) AS hour
),
grid AS (SELECT c.r_currency AS g_currency, h.hour FROM (SELECT DISTINCT r_currency FROM v) c, hours h)
SELECT g.g_currency AS r_currency, g.hour, v.r_rate, v.r_time, v.r_seq
FROM grid g ASOF JOIN v ON g.g_currency = v.r_currency AND g.hour >= v.r_time
