-- favourite products: what the ladle job of the same name returns,
-- stated in DuckDB SQL over the source tables registered as views.
WITH counts AS (
  SELECT p.customer_id, m.product_name, COUNT(*) AS order_count
  FROM purchases p JOIN menu m ON p.product_id = m.product_id
  GROUP BY p.customer_id, m.product_name
), ranked AS (
  SELECT *, RANK() OVER (PARTITION BY customer_id ORDER BY order_count DESC) AS rnk FROM counts
)
SELECT customer_id, product_name, order_count, CAST(rnk AS BIGINT) AS rank FROM ranked WHERE rnk = 1
