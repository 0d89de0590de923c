-- stream_validate_orders (same final table as validate_order_feed)
WITH m AS (
  SELECT o_seq, any_value(o_order_no) AS o_order_no, any_value(o_currency) AS o_currency,
         any_value(o_time) AS o_time, any_value(o_amount) AS o_amount, count(*) AS repeats
  FROM order_feed GROUP BY o_seq
)
SELECT m.o_seq, m.o_order_no,
       CASE WHEN m.o_currency IS NULL THEN 'null_currency'
            WHEN c.currency_code IS NULL THEN 'unknown_currency'
            WHEN m.o_time IS NULL THEN 'null_time'
            WHEN m.o_amount IS NULL THEN 'null_amount'
            WHEN length(m.o_order_no) > 64 THEN 'order_no_too_long' END AS reason,
       m.repeats
FROM m LEFT JOIN currencies c ON m.o_currency = c.currency_code
