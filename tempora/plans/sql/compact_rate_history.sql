-- compact_rate_history
WITH v AS (
  SELECT * FROM rate_feed
  WHERE r_currency IS NOT NULL AND r_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r_currency, r_time ORDER BY r_seq DESC) = 1
), versions AS (
  SELECT r_currency, r_rate, r_time AS valid_from,
         lead(r_time) OVER (PARTITION BY r_currency ORDER BY r_time) AS valid_to, r_seq
  FROM v
),
marked AS (
  SELECT *, lag(r_rate) OVER w AS prev_rate, row_number() OVER w AS rn
  FROM versions WINDOW w AS (PARTITION BY r_currency ORDER BY valid_from)
),
kept AS (SELECT * FROM marked WHERE rn = 1 OR prev_rate IS DISTINCT FROM r_rate)
SELECT r_currency, r_rate, valid_from,
       lead(valid_from) OVER (PARTITION BY r_currency ORDER BY valid_from) AS valid_to, r_seq
FROM kept
