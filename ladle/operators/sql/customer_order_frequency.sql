-- customer order frequency: what the ladle job of the same name returns,
-- stated in DuckDB SQL over the source tables registered as views.
SELECT customer_id, COUNT(DISTINCT order_id) AS orders, COUNT(*) AS pizzas,
       MIN(order_time) AS first_order_time, MAX(order_time) AS last_order_time
FROM customer_orders GROUP BY customer_id
