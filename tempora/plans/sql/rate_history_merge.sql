-- rate_history_merge
WITH v AS (
  SELECT * FROM rate_feed
  WHERE r_currency IS NOT NULL AND r_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r_currency, r_time ORDER BY r_seq DESC) = 1
), versions AS (
  SELECT r_currency, r_rate, r_time AS valid_from,
         lead(r_time) OVER (PARTITION BY r_currency ORDER BY r_time) AS valid_to, r_seq
  FROM v
)
SELECT *, valid_to IS NULL AS is_current FROM versions
