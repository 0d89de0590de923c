-- rate_coverage_by_currency
WITH v AS (
  SELECT * FROM rate_feed
  WHERE r_currency IS NOT NULL AND r_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r_currency, r_time ORDER BY r_seq DESC) = 1
), msgs AS (
  SELECT * FROM order_feed
  QUALIFY row_number() OVER (PARTITION BY o_seq ORDER BY o_seq) = 1
),
r AS (
  SELECT r_currency, count(DISTINCT r_seq) AS n_rates, min(r_time) AS first_rate_time, max(r_time) AS last_rate_time
  FROM rate_feed WHERE r_currency IS NOT NULL AND r_time IS NOT NULL GROUP BY r_currency
),
j AS (SELECT o.o_currency, v.r_seq FROM msgs o ASOF LEFT JOIN v ON o.o_currency = v.r_currency AND o.o_time >= v.r_time),
o AS (SELECT o_currency, count(*) AS n_orders, count(r_seq) AS n_priced FROM j GROUP BY o_currency)
SELECT c.currency_code, coalesce(r.n_rates, 0)::BIGINT AS n_rates, r.first_rate_time, r.last_rate_time,
       coalesce(o.n_orders, 0)::BIGINT AS n_orders, coalesce(o.n_priced, 0)::BIGINT AS n_priced
FROM currencies c LEFT JOIN r ON c.currency_code = r.r_currency LEFT JOIN o ON c.currency_code = o.o_currency
