-- delivery speed: what the ladle job of the same name returns,
-- stated in DuckDB SQL over the source tables registered as views.
WITH clean_deliveries AS (
  SELECT order_id, runner_id,
         CASE WHEN regexp_full_match(pickup_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN TRY_CAST(pickup_time AS TIMESTAMP) END AS pickup_time,
         TRY_CAST(NULLIF(regexp_replace(distance, '[^0-9.]', '', 'g'), '') AS DECIMAL(12,2)) AS distance,
         TRY_CAST(NULLIF(regexp_replace(duration, '[^0-9.]', '', 'g'), '') AS DECIMAL(12,2)) AS duration,
         CASE WHEN cancellation IN ('', 'null', 'NaN') THEN NULL ELSE cancellation END AS cancellation
  FROM runner_orders
), groups AS (
  SELECT order_id, order_time, COUNT(*) AS n FROM customer_orders GROUP BY order_id, order_time
), runs AS (
  SELECT *, CAST(distance * 100 AS BIGINT) AS dc, CAST(duration * 100 AS BIGINT) AS uc
  FROM clean_deliveries WHERE pickup_time IS NOT NULL
)
SELECT r.order_id, r.runner_id, g.n AS pizzas_count, r.distance, r.duration,
       CASE WHEN r.uc <> 0 THEN ((12000 * r.dc + r.uc) // (2 * r.uc)) / 100.0 END AS speed
FROM runs r JOIN groups g ON r.order_id = g.order_id
