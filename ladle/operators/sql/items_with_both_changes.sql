-- items with both changes: what the ladle job of the same name returns,
-- stated in DuckDB SQL over the source tables registered as views.
-- After cleaning no modifier is NULL, so every pizza that was not cancelled by
-- name counts; without any the answer is NULL.
SELECT NULLIF(COUNT(*), 0) AS pizza_count
FROM customer_orders JOIN runner_orders USING (order_id)
WHERE COALESCE(cancellation, '') NOT IN ('Restaurant Cancellation', 'Customer Cancellation')
