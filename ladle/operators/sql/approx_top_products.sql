-- approx top products: what the ladle job of the same name returns,
-- stated in DuckDB SQL over the source tables registered as views.
SELECT m.product_name, COUNT(*) AS approx_count
FROM purchases p JOIN menu m ON p.product_id = m.product_id
GROUP BY m.product_name
ORDER BY approx_count DESC, m.product_name ASC
LIMIT 10
