-- order_amendment_report
WITH m AS (
  SELECT o_seq, any_value(o_order_no) AS o_order_no, count(*) AS copies FROM order_feed GROUP BY o_seq
),
a AS (SELECT o_seq, o_amount FROM order_feed QUALIFY row_number() OVER (PARTITION BY o_seq ORDER BY o_seq) = 1),
g AS (
  SELECT o_order_no, count(*) AS n_messages, min(o_seq) AS first_seq, max(o_seq) AS last_seq, sum(copies)::BIGINT AS deliveries
  FROM m GROUP BY o_order_no HAVING count(*) >= 2
)
SELECT g.o_order_no, g.n_messages, g.first_seq, g.last_seq, fa.o_amount AS first_amount, la.o_amount AS last_amount, g.deliveries
FROM g JOIN a fa ON fa.o_seq = g.first_seq JOIN a la ON la.o_seq = g.last_seq
