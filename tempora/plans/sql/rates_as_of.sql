-- rates_as_of
SELECT r_currency, r_rate, r_time, r_seq FROM rate_feed
WHERE r_currency IS NOT NULL AND r_time IS NOT NULL AND r_time <= TIMESTAMPTZ '2026-03-05 12:00:00+00'
QUALIFY row_number() OVER (PARTITION BY r_currency ORDER BY r_time DESC, r_seq DESC) = 1
