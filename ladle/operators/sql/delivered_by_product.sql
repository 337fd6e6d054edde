-- delivered by product: what the ladle job of the same name returns,
-- stated in DuckDB SQL over the source tables registered as views.
SELECT pn.pizza_name, COUNT(*) AS pizza_type_count
FROM customer_orders co
JOIN pizza_names pn ON co.pizza_id = pn.pizza_id
JOIN runner_orders d ON co.order_id = d.order_id
WHERE (d.cancellation IS NULL OR d.cancellation NOT IN ('Restaurant Cancellation', 'Customer Cancellation'))
GROUP BY pn.pizza_name
