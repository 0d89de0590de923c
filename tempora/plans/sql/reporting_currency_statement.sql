-- reporting_currency_statement
WITH v AS (
  SELECT * FROM rate_feed
  WHERE r_currency IS NOT NULL AND r_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r_currency, r_time ORDER BY r_seq DESC) = 1
), last_msg AS (
  SELECT * FROM order_feed
  QUALIFY row_number() OVER (PARTITION BY o_order_no ORDER BY o_seq DESC) = 1
), own AS (
  SELECT o.*, CASE WHEN c.is_base THEN 100 ELSE v.r_rate END AS own_rate
  FROM last_msg o ASOF LEFT JOIN v ON o.o_currency = v.r_currency AND o.o_time >= v.r_time
  LEFT JOIN currencies c ON c.currency_code = o.o_currency
  WHERE o.o_time IS NOT NULL
), both_rates AS (
  SELECT o.*, v.r_rate AS reporting_rate
  FROM (SELECT own.*, reporting_currency FROM own, (VALUES ('USD'), ('EUR'), ('HKD')) t(reporting_currency)) o
  ASOF LEFT JOIN v ON o.reporting_currency = v.r_currency AND o.o_time >= v.r_time
), valued AS (
  SELECT reporting_currency, CAST(o_time AS DATE) AS day,
         CASE WHEN reporting_rate <> 0 THEN CAST(o_amount AS BIGINT) * own_rate // reporting_rate END AS value
  FROM both_rates
)
SELECT reporting_currency, day, count(*) AS n_orders, count(*) - count(value) AS n_unvalued, CAST(sum(value) AS BIGINT) AS total
FROM valued GROUP BY ALL
