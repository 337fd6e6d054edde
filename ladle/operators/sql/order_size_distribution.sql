-- order size distribution: what the ladle job of the same name returns,
-- stated in DuckDB SQL over the source tables registered as views.
WITH sizes AS (SELECT order_id, COUNT(*) AS n FROM customer_orders GROUP BY order_id)
SELECT n AS pizzas_per_order, COUNT(*) AS orders, CAST(SUM(n) AS BIGINT) AS pizzas
FROM sizes GROUP BY n
