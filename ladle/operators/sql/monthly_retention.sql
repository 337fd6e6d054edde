-- monthly retention: what the ladle job of the same name returns,
-- stated in DuckDB SQL over the source tables registered as views.
WITH active AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
  FROM purchases WHERE order_date IS NOT NULL
), firsts AS (
  SELECT customer_id, MIN(month) AS first_month FROM active GROUP BY customer_id
), per_month AS (
  SELECT a.month,
         COUNT(*) AS active_customers,
         COUNT(*) FILTER (WHERE a.month = f.first_month) AS new_customers,
         COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM active p WHERE p.customer_id = a.customer_id
                                        AND p.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)))
           AS retained_customers
  FROM active a JOIN firsts f ON a.customer_id = f.customer_id
  GROUP BY a.month
)
SELECT m.month, m.active_customers, m.new_customers, m.retained_customers,
       CAST(m.retained_customers AS DOUBLE) / p.active_customers AS retention_rate
FROM per_month m
LEFT JOIN per_month p ON p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
