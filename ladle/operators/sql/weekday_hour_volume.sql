-- weekday hour volume: what the ladle job of the same name returns,
-- stated in DuckDB SQL over the source tables registered as views.
SELECT dayname(order_time) AS day_of_week, CAST(hour(order_time) AS INTEGER) AS hour_of_day,
       COUNT(*) AS pizza_count, COUNT(DISTINCT order_id) AS orders
FROM customer_orders WHERE order_time IS NOT NULL GROUP BY 1, 2
