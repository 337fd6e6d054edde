-- clean deliveries: what the ladle job of the same name returns,
-- stated in DuckDB SQL over the source tables registered as views.
WITH clean_deliveries AS (
  SELECT order_id, runner_id,
         CASE WHEN regexp_full_match(pickup_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN TRY_CAST(pickup_time AS TIMESTAMP) END AS pickup_time,
         TRY_CAST(NULLIF(regexp_replace(distance, '[^0-9.]', '', 'g'), '') AS DECIMAL(12,2)) AS distance,
         TRY_CAST(NULLIF(regexp_replace(duration, '[^0-9.]', '', 'g'), '') AS DECIMAL(12,2)) AS duration,
         CASE WHEN cancellation IN ('', 'null', 'NaN') THEN NULL ELSE cancellation END AS cancellation
  FROM runner_orders
)
SELECT * FROM clean_deliveries
