-- late_orders
WITH m AS (
  SELECT * FROM order_feed WHERE o_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY o_seq ORDER BY o_seq) = 1
),
w AS (
  SELECT *, max(o_time) OVER (ORDER BY o_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 HOUR AS watermark
  FROM m
)
SELECT o_seq, o_order_no, o_time, watermark,
       CAST((epoch_us(watermark) - epoch_us(o_time)) // 1000000 AS BIGINT) AS lateness_seconds
FROM w WHERE o_time < watermark
