-- product mix: what the ladle job of the same name returns,
-- stated in DuckDB SQL over the source tables registered as views.
SELECT customer_id,
       COUNT(*) FILTER (WHERE pizza_id = 1) AS meat_lovers,
       COUNT(*) FILTER (WHERE pizza_id = 2) AS vegetarian
FROM customer_orders GROUP BY customer_id
