-- stream order pickups: every distinct order with every distinct pickup of it.
WITH orders AS (
  SELECT DISTINCT order_id, order_time FROM customer_orders WHERE order_time IS NOT NULL
), pickups AS (
  SELECT DISTINCT order_id, runner_id, TRY_CAST(pickup_time AS TIMESTAMP) AS pickup_time
  FROM runner_orders WHERE regexp_full_match(pickup_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
)
SELECT order_id, order_time, runner_id, pickup_time,
       CAST(epoch(pickup_time) - epoch(order_time) AS BIGINT) AS wait_seconds
FROM orders JOIN pickups USING (order_id) WHERE pickup_time IS NOT NULL
