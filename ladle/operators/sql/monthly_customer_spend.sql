-- monthly customer spend: what the ladle job of the same name returns,
-- stated in DuckDB SQL over the source tables registered as views.
SELECT p.customer_id, CAST(date_trunc('month', p.order_date) AS DATE) AS month,
       COUNT(*) AS items, CAST(SUM(m.price) AS BIGINT) AS spend
FROM purchases p JOIN menu m ON p.product_id = m.product_id
WHERE p.order_date IS NOT NULL
GROUP BY 1, 2
