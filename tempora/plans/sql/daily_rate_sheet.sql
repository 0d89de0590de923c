-- daily_rate_sheet
WITH v AS (
  SELECT r_currency, r_rate, epoch_us(r_time) AS f, lead(epoch_us(r_time)) OVER (PARTITION BY r_currency ORDER BY r_time) AS u
  FROM (SELECT * FROM rate_feed WHERE r_currency IS NOT NULL AND r_time IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY r_currency, r_time ORDER BY r_seq DESC) = 1)
), days AS (
  SELECT CAST(DATE '2026-03-02' + CAST(i AS INTEGER) AS DATE) AS day,
         epoch_us(TIMESTAMP '2026-03-02') + i * 86400000000 AS s, epoch_us(TIMESTAMP '2026-03-03') + i * 86400000000 AS e
  FROM range(7) t(i)
), p AS (
  SELECT *, least(coalesce(u, e), e) - greatest(f, s) AS w FROM v JOIN days ON f < e AND (u IS NULL OR u > s)
)
SELECT r_currency AS currency, day, max(r_rate) FILTER (f <= s) AS open_rate,
       last(r_rate ORDER BY f) AS close_rate, min(r_rate) AS low_rate, max(r_rate) AS high_rate,
       sum(CAST(r_rate AS HUGEINT) * w)::DOUBLE / sum(w) FILTER (r_rate IS NOT NULL)::DOUBLE AS avg_rate
FROM p GROUP BY ALL
