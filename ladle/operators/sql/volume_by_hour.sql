-- volume by hour: what the ladle job of the same name returns,
-- stated in DuckDB SQL over the source tables registered as views.
SELECT CAST(hour(order_time) AS INTEGER) AS hour_of_day, COUNT(*) AS pizza_count
FROM customer_orders WHERE order_time IS NOT NULL GROUP BY 1
