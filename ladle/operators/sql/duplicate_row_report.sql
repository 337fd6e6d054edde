-- duplicate row report: what the ladle job of the same name returns,
-- stated in DuckDB SQL over the source tables registered as views.
SELECT 'purchases' AS table_name, (SELECT COUNT(*) FROM purchases) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT customer_id, order_date, product_id FROM purchases)) AS distinct_rows, (SELECT COUNT(*) FROM purchases) - (SELECT COUNT(*) FROM (SELECT DISTINCT customer_id, order_date, product_id FROM purchases)) AS repeated_rows, 'customer_id' AS key_column, (SELECT COUNT(*) FROM (SELECT customer_id FROM (SELECT DISTINCT customer_id, order_date, product_id FROM purchases) GROUP BY customer_id HAVING COUNT(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'members' AS table_name, (SELECT COUNT(*) FROM members) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT customer_id, join_date FROM members)) AS distinct_rows, (SELECT COUNT(*) FROM members) - (SELECT COUNT(*) FROM (SELECT DISTINCT customer_id, join_date FROM members)) AS repeated_rows, 'customer_id' AS key_column, (SELECT COUNT(*) FROM (SELECT customer_id FROM (SELECT DISTINCT customer_id, join_date FROM members) GROUP BY customer_id HAVING COUNT(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'customer_orders' AS table_name, (SELECT COUNT(*) FROM customer_orders) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT order_id, customer_id, pizza_id, exclusions, extras, order_time FROM customer_orders)) AS distinct_rows, (SELECT COUNT(*) FROM customer_orders) - (SELECT COUNT(*) FROM (SELECT DISTINCT order_id, customer_id, pizza_id, exclusions, extras, order_time FROM customer_orders)) AS repeated_rows, 'order_id' AS key_column, (SELECT COUNT(*) FROM (SELECT order_id FROM (SELECT DISTINCT order_id, customer_id, pizza_id, exclusions, extras, order_time FROM customer_orders) GROUP BY order_id HAVING COUNT(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'runner_orders' AS table_name, (SELECT COUNT(*) FROM runner_orders) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT order_id, runner_id, pickup_time, distance, duration, cancellation FROM runner_orders)) AS distinct_rows, (SELECT COUNT(*) FROM runner_orders) - (SELECT COUNT(*) FROM (SELECT DISTINCT order_id, runner_id, pickup_time, distance, duration, cancellation FROM runner_orders)) AS repeated_rows, 'order_id' AS key_column, (SELECT COUNT(*) FROM (SELECT order_id FROM (SELECT DISTINCT order_id, runner_id, pickup_time, distance, duration, cancellation FROM runner_orders) GROUP BY order_id HAVING COUNT(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'runners' AS table_name, (SELECT COUNT(*) FROM runners) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT runner_id, registration_date FROM runners)) AS distinct_rows, (SELECT COUNT(*) FROM runners) - (SELECT COUNT(*) FROM (SELECT DISTINCT runner_id, registration_date FROM runners)) AS repeated_rows, 'runner_id' AS key_column, (SELECT COUNT(*) FROM (SELECT runner_id FROM (SELECT DISTINCT runner_id, registration_date FROM runners) GROUP BY runner_id HAVING COUNT(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'menu' AS table_name, (SELECT COUNT(*) FROM menu) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT product_id, product_name, price FROM menu)) AS distinct_rows, (SELECT COUNT(*) FROM menu) - (SELECT COUNT(*) FROM (SELECT DISTINCT product_id, product_name, price FROM menu)) AS repeated_rows, 'product_id' AS key_column, (SELECT COUNT(*) FROM (SELECT product_id FROM (SELECT DISTINCT product_id, product_name, price FROM menu) GROUP BY product_id HAVING COUNT(*) > 1)) AS conflicting_keys
