-- volume by weekday: what the ladle job of the same name returns,
-- stated in DuckDB SQL over the source tables registered as views.
SELECT rpad(dayname(order_time), 9, ' ') AS day_of_week, COUNT(*) AS pizza_count
FROM customer_orders GROUP BY 1
