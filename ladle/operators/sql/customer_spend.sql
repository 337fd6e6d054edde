-- customer spend: what the ladle job of the same name returns,
-- stated in DuckDB SQL over the source tables registered as views.
SELECT p.customer_id, CAST(SUM(m.price) AS BIGINT) AS total_spent
FROM purchases p JOIN menu m ON p.product_id = m.product_id
GROUP BY p.customer_id
