-- visit gaps: what the ladle job of the same name returns,
-- stated in DuckDB SQL over the source tables registered as views.
WITH days AS (
  SELECT DISTINCT customer_id, order_date FROM purchases WHERE order_date IS NOT NULL
)
SELECT customer_id, order_date,
       CAST(ROW_NUMBER() OVER w AS INTEGER) AS visit_number,
       CAST(date_diff('day', LAG(order_date) OVER w, order_date) AS INTEGER) AS days_since_previous
FROM days
WINDOW w AS (PARTITION BY customer_id ORDER BY order_date)
