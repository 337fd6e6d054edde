-- build order fact: what the ladle job of the same name returns,
-- stated in DuckDB SQL over the source tables registered as views.
WITH clean_deliveries AS (
  SELECT order_id, runner_id,
         CASE WHEN regexp_full_match(pickup_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN TRY_CAST(pickup_time AS TIMESTAMP) END AS pickup_time,
         TRY_CAST(NULLIF(regexp_replace(distance, '[^0-9.]', '', 'g'), '') AS DECIMAL(12,2)) AS distance,
         TRY_CAST(NULLIF(regexp_replace(duration, '[^0-9.]', '', 'g'), '') AS DECIMAL(12,2)) AS duration,
         CASE WHEN cancellation IN ('', 'null', 'NaN') THEN NULL ELSE cancellation END AS cancellation
  FROM (SELECT DISTINCT * FROM runner_orders)
), orders AS (
  SELECT order_id, customer_id, order_time, COUNT(*) AS pizza_count
  FROM customer_orders GROUP BY order_id, customer_id, order_time
), runs AS (SELECT * FROM clean_deliveries)
SELECT o.order_id, o.customer_id, o.order_time, o.pizza_count, r.runner_id, r.pickup_time,
       r.distance, r.duration, r.cancellation,
       COALESCE(r.cancellation IN ('Restaurant Cancellation', 'Customer Cancellation'), false) AS cancelled,
       date_diff('second', o.order_time, r.pickup_time) AS wait_seconds
FROM orders o LEFT JOIN runs r ON o.order_id = r.order_id
