-- pickup minutes per order: what the ladle job of the same name returns,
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
  SELECT DISTINCT order_id, order_time FROM customer_orders WHERE order_time IS NOT NULL
), runs AS (
  SELECT * FROM clean_deliveries WHERE pickup_time IS NOT NULL
), waits AS (
  SELECT o.order_id, r.runner_id, o.order_time, r.pickup_time,
         date_diff('second', o.order_time, r.pickup_time) AS wait_seconds
  FROM orders o JOIN runs r ON o.order_id = r.order_id
)
SELECT runner_id, AVG(wait_seconds) / 60.0 AS avg_minutes FROM waits GROUP BY runner_id
