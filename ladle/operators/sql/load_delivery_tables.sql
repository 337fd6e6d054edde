-- load delivery tables: what the ladle job of the same name returns,
-- stated in DuckDB SQL over the source tables registered as views.
SELECT 'customer_orders' AS table_name, COUNT(*) AS rows_read, COUNT(*) AS rows_written FROM customer_orders
UNION ALL
SELECT 'runner_orders' AS table_name, COUNT(*) AS rows_read, COUNT(*) AS rows_written FROM runner_orders
UNION ALL
SELECT 'runners' AS table_name, COUNT(*) AS rows_read, COUNT(*) AS rows_written FROM runners
UNION ALL
SELECT 'pizza_names' AS table_name, COUNT(*) AS rows_read, COUNT(*) AS rows_written FROM pizza_names
UNION ALL
SELECT 'pizza_recipes' AS table_name, COUNT(*) AS rows_read, COUNT(*) AS rows_written FROM pizza_recipes
UNION ALL
SELECT 'pizza_toppings' AS table_name, COUNT(*) AS rows_read, COUNT(*) AS rows_written FROM pizza_toppings
