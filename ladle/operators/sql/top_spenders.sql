-- top spenders: what the ladle job of the same name returns,
-- stated in DuckDB SQL over the source tables registered as views.
WITH spend AS (
  SELECT p.customer_id, CAST(SUM(m.price) AS BIGINT) AS total_spent
  FROM purchases p JOIN menu m ON p.product_id = m.product_id
  GROUP BY p.customer_id
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_spent DESC, customer_id ASC) AS INTEGER) AS rank,
       customer_id, total_spent
FROM spend WHERE total_spent IS NOT NULL
ORDER BY rank LIMIT 10
