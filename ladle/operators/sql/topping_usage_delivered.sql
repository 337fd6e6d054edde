-- topping usage delivered: what the ladle job of the same name returns,
-- stated in DuckDB SQL over the source tables registered as views.
WITH clean_deliveries AS (
  SELECT order_id, runner_id,
         CASE WHEN regexp_full_match(pickup_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN TRY_CAST(pickup_time AS TIMESTAMP) END AS pickup_time,
         TRY_CAST(NULLIF(regexp_replace(distance, '[^0-9.]', '', 'g'), '') AS DECIMAL(12,2)) AS distance,
         TRY_CAST(NULLIF(regexp_replace(duration, '[^0-9.]', '', 'g'), '') AS DECIMAL(12,2)) AS duration,
         CASE WHEN cancellation IN ('', 'null', 'NaN') THEN NULL ELSE cancellation END AS cancellation
  FROM runner_orders
), recipe AS (
  SELECT DISTINCT r.pizza_id, TRY_CAST(r.piece AS INTEGER) AS topping_id
  FROM (SELECT pizza_id, trim(unnest(string_split(toppings, ','))) AS piece FROM pizza_recipes WHERE toppings IS NOT NULL) r
  JOIN pizza_toppings t ON TRY_CAST(r.piece AS INTEGER) = t.topping_id
  WHERE regexp_full_match(r.piece, '[0-9]+')
), picked AS (
  SELECT DISTINCT order_id FROM clean_deliveries WHERE pickup_time IS NOT NULL
), items AS (
  SELECT ROW_NUMBER() OVER () AS item_id, co.*
  FROM customer_orders co WHERE co.order_id IN (SELECT order_id FROM picked)
), excluded AS (
  SELECT DISTINCT e.item_id, TRY_CAST(e.piece AS INTEGER) AS topping_id
  FROM (SELECT item_id, trim(unnest(string_split(exclusions, ','))) AS piece FROM items WHERE exclusions IS NOT NULL) e
  WHERE regexp_full_match(e.piece, '[0-9]+')
), base AS (
  SELECT i.item_id, r.topping_id FROM items i JOIN recipe r ON i.pizza_id = r.pizza_id
  WHERE NOT EXISTS (SELECT 1 FROM excluded x WHERE x.item_id = i.item_id AND x.topping_id = r.topping_id)
), added AS (
  SELECT a.item_id, TRY_CAST(a.piece AS INTEGER) AS topping_id
  FROM (SELECT item_id, trim(unnest(string_split(extras, ','))) AS piece FROM items WHERE extras IS NOT NULL) a
  WHERE regexp_full_match(a.piece, '[0-9]+')
), uses AS (
  SELECT topping_id FROM base UNION ALL SELECT topping_id FROM added
)
SELECT t.topping_id, t.topping_name, COUNT(*) AS uses
FROM uses u JOIN pizza_toppings t ON u.topping_id = t.topping_id
GROUP BY t.topping_id, t.topping_name
