-- order status summary: what the ladle job of the same name returns,
-- stated in DuckDB SQL over the source tables registered as views.
WITH clean_deliveries AS (
  SELECT order_id,
         CASE WHEN regexp_full_match(pickup_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN TRY_CAST(pickup_time AS TIMESTAMP) END AS pickup_time,
         CASE WHEN cancellation IN ('', 'null', 'NaN') THEN NULL ELSE cancellation END AS cancellation
  FROM runner_orders
), orders AS (
  SELECT order_id, COUNT(*) AS pizzas FROM customer_orders GROUP BY order_id
), runs AS (
  SELECT order_id,
         BOOL_OR(pickup_time IS NOT NULL) AS picked,
         BOOL_OR(COALESCE(cancellation = 'Restaurant Cancellation', false)) AS by_restaurant,
         BOOL_OR(COALESCE(cancellation = 'Customer Cancellation', false)) AS by_customer,
         BOOL_OR(cancellation IS NOT NULL) AS other
  FROM clean_deliveries GROUP BY order_id
)
SELECT CASE WHEN r.order_id IS NULL THEN 'no_runner'
            WHEN r.picked THEN 'picked_up'
            WHEN r.by_restaurant THEN 'restaurant_cancelled'
            WHEN r.by_customer THEN 'customer_cancelled'
            WHEN r.other THEN 'other_cancelled'
            ELSE 'assigned_not_picked' END AS status,
       COUNT(*) AS orders, CAST(SUM(o.pizzas) AS BIGINT) AS pizzas
FROM orders o LEFT JOIN runs r ON o.order_id = r.order_id
GROUP BY 1
