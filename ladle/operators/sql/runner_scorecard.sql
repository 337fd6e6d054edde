-- runner scorecard: what the ladle job of the same name returns,
-- stated in DuckDB SQL over the source tables registered as views.
WITH clean_deliveries AS (
  SELECT order_id, runner_id,
         CASE WHEN regexp_full_match(pickup_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN TRY_CAST(pickup_time AS TIMESTAMP) END AS pickup_time,
         TRY_CAST(NULLIF(regexp_replace(distance, '[^0-9.]', '', 'g'), '') AS DECIMAL(12,2)) AS distance,
         TRY_CAST(NULLIF(regexp_replace(duration, '[^0-9.]', '', 'g'), '') AS DECIMAL(12,2)) AS duration,
         CASE WHEN cancellation IN ('', 'null', 'NaN') THEN NULL ELSE cancellation END AS cancellation
  FROM runner_orders
), stats AS (
  SELECT d.runner_id, COUNT(*) AS assigned,
         COUNT(*) FILTER (WHERE (d.cancellation IS NULL OR d.cancellation NOT IN ('Restaurant Cancellation', 'Customer Cancellation'))) AS delivered,
         COUNT(d.pickup_time) AS picked_up,
         CAST(SUM(d.distance) * 100 AS BIGINT) AS cents, COUNT(d.distance) AS n,
         AVG(CASE WHEN d.distance IS NOT NULL AND d.duration IS NOT NULL AND d.duration > 0
                  THEN 60 * CAST(d.distance AS DOUBLE) / CAST(d.duration AS DOUBLE) END) AS avg_speed
  FROM clean_deliveries d WHERE d.runner_id IS NOT NULL GROUP BY d.runner_id
), known AS (
  SELECT runner_id, registration_date FROM runners WHERE runner_id IS NOT NULL
)
SELECT COALESCE(k.runner_id, s.runner_id) AS runner_id, k.registration_date,
       COALESCE(s.assigned, 0) AS assigned, COALESCE(s.delivered, 0) AS delivered,
       COALESCE(s.picked_up, 0) AS picked_up,
       CASE WHEN COALESCE(s.assigned, 0) > 0 THEN 100 * s.picked_up // s.assigned END AS delivery_percent,
       CASE WHEN s.n > 0 THEN ((2 * s.cents + s.n) // (2 * s.n)) / 100.0 END AS avg_distance,
       s.avg_speed
FROM known k FULL OUTER JOIN stats s ON k.runner_id = s.runner_id
