-- dedupe_orders_last_write
WITH last_msg AS (
  SELECT * FROM order_feed
  QUALIFY row_number() OVER (PARTITION BY o_order_no ORDER BY o_seq DESC) = 1
)
SELECT * FROM last_msg
