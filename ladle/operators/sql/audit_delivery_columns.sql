-- audit delivery columns: what the ladle job of the same name returns,
-- stated in DuckDB SQL over the source tables registered as views.
WITH clean_items AS (
  SELECT order_id, customer_id, pizza_id,
         CASE WHEN exclusions IS NULL OR exclusions = 'null' THEN '' ELSE exclusions END AS exclusions,
         CASE WHEN extras IS NULL OR extras = 'null' THEN '' ELSE extras END AS extras,
         order_time
  FROM customer_orders
), clean_deliveries AS (
  SELECT order_id, runner_id,
         CASE WHEN regexp_full_match(pickup_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN TRY_CAST(pickup_time AS TIMESTAMP) END AS pickup_time,
         TRY_CAST(NULLIF(regexp_replace(distance, '[^0-9.]', '', 'g'), '') AS DECIMAL(12,2)) AS distance,
         TRY_CAST(NULLIF(regexp_replace(duration, '[^0-9.]', '', 'g'), '') AS DECIMAL(12,2)) AS duration,
         CASE WHEN cancellation IN ('', 'null', 'NaN') THEN NULL ELSE cancellation END AS cancellation
  FROM runner_orders
)
SELECT 'customer_orders' AS table_name, 'raw' AS stage, 'order_id' AS column_name, 'bigint' AS data_type, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE order_id IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_blank, CAST(0 AS BIGINT) AS n_sentinel FROM customer_orders
UNION ALL
SELECT 'customer_orders' AS table_name, 'raw' AS stage, 'customer_id' AS column_name, 'bigint' AS data_type, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE customer_id IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_blank, CAST(0 AS BIGINT) AS n_sentinel FROM customer_orders
UNION ALL
SELECT 'customer_orders' AS table_name, 'raw' AS stage, 'pizza_id' AS column_name, 'int' AS data_type, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE pizza_id IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_blank, CAST(0 AS BIGINT) AS n_sentinel FROM customer_orders
UNION ALL
SELECT 'customer_orders' AS table_name, 'raw' AS stage, 'exclusions' AS column_name, 'string' AS data_type, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE exclusions IS NULL) AS n_null, CAST(COUNT(*) FILTER (WHERE exclusions = '') AS BIGINT) AS n_blank, CAST(COUNT(*) FILTER (WHERE exclusions IN ('null', 'NaN')) AS BIGINT) AS n_sentinel FROM customer_orders
UNION ALL
SELECT 'customer_orders' AS table_name, 'raw' AS stage, 'extras' AS column_name, 'string' AS data_type, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE extras IS NULL) AS n_null, CAST(COUNT(*) FILTER (WHERE extras = '') AS BIGINT) AS n_blank, CAST(COUNT(*) FILTER (WHERE extras IN ('null', 'NaN')) AS BIGINT) AS n_sentinel FROM customer_orders
UNION ALL
SELECT 'customer_orders' AS table_name, 'raw' AS stage, 'order_time' AS column_name, 'timestamp_ntz' AS data_type, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE order_time IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_blank, CAST(0 AS BIGINT) AS n_sentinel FROM customer_orders
UNION ALL
SELECT 'runner_orders' AS table_name, 'raw' AS stage, 'order_id' AS column_name, 'bigint' AS data_type, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE order_id IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_blank, CAST(0 AS BIGINT) AS n_sentinel FROM runner_orders
UNION ALL
SELECT 'runner_orders' AS table_name, 'raw' AS stage, 'runner_id' AS column_name, 'bigint' AS data_type, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE runner_id IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_blank, CAST(0 AS BIGINT) AS n_sentinel FROM runner_orders
UNION ALL
SELECT 'runner_orders' AS table_name, 'raw' AS stage, 'pickup_time' AS column_name, 'string' AS data_type, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE pickup_time IS NULL) AS n_null, CAST(COUNT(*) FILTER (WHERE pickup_time = '') AS BIGINT) AS n_blank, CAST(COUNT(*) FILTER (WHERE pickup_time IN ('null', 'NaN')) AS BIGINT) AS n_sentinel FROM runner_orders
UNION ALL
SELECT 'runner_orders' AS table_name, 'raw' AS stage, 'distance' AS column_name, 'string' AS data_type, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE distance IS NULL) AS n_null, CAST(COUNT(*) FILTER (WHERE distance = '') AS BIGINT) AS n_blank, CAST(COUNT(*) FILTER (WHERE distance IN ('null', 'NaN')) AS BIGINT) AS n_sentinel FROM runner_orders
UNION ALL
SELECT 'runner_orders' AS table_name, 'raw' AS stage, 'duration' AS column_name, 'string' AS data_type, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE duration IS NULL) AS n_null, CAST(COUNT(*) FILTER (WHERE duration = '') AS BIGINT) AS n_blank, CAST(COUNT(*) FILTER (WHERE duration IN ('null', 'NaN')) AS BIGINT) AS n_sentinel FROM runner_orders
UNION ALL
SELECT 'runner_orders' AS table_name, 'raw' AS stage, 'cancellation' AS column_name, 'string' AS data_type, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE cancellation IS NULL) AS n_null, CAST(COUNT(*) FILTER (WHERE cancellation = '') AS BIGINT) AS n_blank, CAST(COUNT(*) FILTER (WHERE cancellation IN ('null', 'NaN')) AS BIGINT) AS n_sentinel FROM runner_orders
UNION ALL
SELECT 'customer_orders' AS table_name, 'clean' AS stage, 'order_id' AS column_name, 'bigint' AS data_type, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE order_id IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_blank, CAST(0 AS BIGINT) AS n_sentinel FROM clean_items
UNION ALL
SELECT 'customer_orders' AS table_name, 'clean' AS stage, 'customer_id' AS column_name, 'bigint' AS data_type, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE customer_id IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_blank, CAST(0 AS BIGINT) AS n_sentinel FROM clean_items
UNION ALL
SELECT 'customer_orders' AS table_name, 'clean' AS stage, 'pizza_id' AS column_name, 'int' AS data_type, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE pizza_id IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_blank, CAST(0 AS BIGINT) AS n_sentinel FROM clean_items
UNION ALL
SELECT 'customer_orders' AS table_name, 'clean' AS stage, 'exclusions' AS column_name, 'string' AS data_type, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE exclusions IS NULL) AS n_null, CAST(COUNT(*) FILTER (WHERE exclusions = '') AS BIGINT) AS n_blank, CAST(COUNT(*) FILTER (WHERE exclusions IN ('null', 'NaN')) AS BIGINT) AS n_sentinel FROM clean_items
UNION ALL
SELECT 'customer_orders' AS table_name, 'clean' AS stage, 'extras' AS column_name, 'string' AS data_type, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE extras IS NULL) AS n_null, CAST(COUNT(*) FILTER (WHERE extras = '') AS BIGINT) AS n_blank, CAST(COUNT(*) FILTER (WHERE extras IN ('null', 'NaN')) AS BIGINT) AS n_sentinel FROM clean_items
UNION ALL
SELECT 'customer_orders' AS table_name, 'clean' AS stage, 'order_time' AS column_name, 'timestamp_ntz' AS data_type, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE order_time IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_blank, CAST(0 AS BIGINT) AS n_sentinel FROM clean_items
UNION ALL
SELECT 'runner_orders' AS table_name, 'clean' AS stage, 'order_id' AS column_name, 'bigint' AS data_type, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE order_id IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_blank, CAST(0 AS BIGINT) AS n_sentinel FROM clean_deliveries
UNION ALL
SELECT 'runner_orders' AS table_name, 'clean' AS stage, 'runner_id' AS column_name, 'bigint' AS data_type, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE runner_id IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_blank, CAST(0 AS BIGINT) AS n_sentinel FROM clean_deliveries
UNION ALL
SELECT 'runner_orders' AS table_name, 'clean' AS stage, 'pickup_time' AS column_name, 'timestamp_ntz' AS data_type, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE pickup_time IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_blank, CAST(0 AS BIGINT) AS n_sentinel FROM clean_deliveries
UNION ALL
SELECT 'runner_orders' AS table_name, 'clean' AS stage, 'distance' AS column_name, 'decimal(12,2)' AS data_type, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE distance IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_blank, CAST(0 AS BIGINT) AS n_sentinel FROM clean_deliveries
UNION ALL
SELECT 'runner_orders' AS table_name, 'clean' AS stage, 'duration' AS column_name, 'decimal(12,2)' AS data_type, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE duration IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_blank, CAST(0 AS BIGINT) AS n_sentinel FROM clean_deliveries
UNION ALL
SELECT 'runner_orders' AS table_name, 'clean' AS stage, 'cancellation' AS column_name, 'string' AS data_type, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE cancellation IS NULL) AS n_null, CAST(COUNT(*) FILTER (WHERE cancellation = '') AS BIGINT) AS n_blank, CAST(COUNT(*) FILTER (WHERE cancellation IN ('null', 'NaN')) AS BIGINT) AS n_sentinel FROM clean_deliveries
