-- visit days: what the ladle job of the same name returns,
-- stated in DuckDB SQL over the source tables registered as views.
SELECT customer_id, COUNT(DISTINCT order_date) AS visited_days
FROM purchases GROUP BY customer_id
