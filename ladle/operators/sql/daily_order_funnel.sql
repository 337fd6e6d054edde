-- daily order funnel: what the ladle job of the same name returns,
-- stated in DuckDB SQL over the source tables registered as views.
WITH clean_deliveries AS (
  SELECT order_id, runner_id,
         CASE WHEN regexp_full_match(pickup_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN TRY_CAST(pickup_time AS TIMESTAMP) END AS pickup_time,
         TRY_CAST(NULLIF(regexp_replace(distance, '[^0-9.]', '', 'g'), '') AS DECIMAL(12,2)) AS distance,
         TRY_CAST(NULLIF(regexp_replace(duration, '[^0-9.]', '', 'g'), '') AS DECIMAL(12,2)) AS duration,
         CASE WHEN cancellation IN ('', 'null', 'NaN') THEN NULL ELSE cancellation END AS cancellation
  FROM runner_orders
), orders AS (
  SELECT order_id, MIN(order_time) AS first_time FROM customer_orders
  GROUP BY order_id HAVING MIN(order_time) IS NOT NULL
), runs AS (
  SELECT order_id, BOOL_OR(pickup_time IS NOT NULL) AS picked,
         BOOL_OR(COALESCE(cancellation IN ('Restaurant Cancellation', 'Customer Cancellation'), false))
           AS cancelled
  FROM clean_deliveries GROUP BY order_id
)
SELECT CAST(o.first_time AS DATE) AS order_day, COUNT(*) AS placed, COUNT(r.order_id) AS assigned,
       COUNT(*) FILTER (WHERE r.picked) AS picked_up, COUNT(*) FILTER (WHERE r.cancelled) AS cancelled
FROM orders o LEFT JOIN runs r ON o.order_id = r.order_id
GROUP BY 1
