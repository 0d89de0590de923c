-- validate_rate_feed
WITH m AS (
  SELECT r_seq, any_value(r_currency) AS r_currency, any_value(r_time) AS r_time, count(*) AS repeats
  FROM rate_feed GROUP BY r_seq
)
SELECT m.r_seq, m.r_currency,
       CASE WHEN m.r_currency IS NULL THEN 'null_currency'
            WHEN c.currency_code IS NULL THEN 'unknown_currency'
            WHEN c.is_base THEN 'base_currency'
            WHEN m.r_time IS NULL THEN 'null_time' END AS reason,
       m.repeats
FROM m LEFT JOIN currencies c ON m.r_currency = c.currency_code
