-- rate_versions_by_arrival
WITH r AS (
  SELECT * FROM rate_feed WHERE r_currency IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r_seq ORDER BY r_seq) = 1
)
SELECT r_currency, r_rate, r_time, r_seq AS valid_from_seq,
       lead(r_seq) OVER (PARTITION BY r_currency ORDER BY r_seq) AS valid_to_seq
FROM r
