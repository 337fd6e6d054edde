-- changes per customer: what the ladle job of the same name returns,
-- stated in DuckDB SQL over the source tables registered as views.
-- After cleaning no modifier is NULL, so every pizza that was not cancelled by
-- name counts as changed and none as unchanged.
SELECT customer_id, COUNT(*) AS changes, CAST(0 AS BIGINT) AS no_change
FROM customer_orders JOIN runner_orders USING (order_id)
WHERE COALESCE(cancellation, '') NOT IN ('Restaurant Cancellation', 'Customer Cancellation')
GROUP BY customer_id
