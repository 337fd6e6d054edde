-- pizza modification rate: what the ladle job of the same name returns,
-- stated in DuckDB SQL over the source tables registered as views.
WITH clean_items AS (
  SELECT order_id, customer_id, pizza_id,
         CASE WHEN exclusions IS NULL OR exclusions = 'null' THEN '' ELSE exclusions END AS exclusions,
         CASE WHEN extras IS NULL OR extras = 'null' THEN '' ELSE extras END AS extras,
         order_time
  FROM customer_orders
), counts AS (
  SELECT pn.pizza_name, COUNT(*) AS pizzas,
         COUNT(*) FILTER (WHERE i.exclusions <> '' OR i.extras <> '') AS modified
  FROM clean_items i JOIN pizza_names pn ON i.pizza_id = pn.pizza_id
  GROUP BY pn.pizza_name
)
SELECT pizza_name, pizzas, modified, CAST(modified AS DOUBLE) / pizzas AS modified_share FROM counts
