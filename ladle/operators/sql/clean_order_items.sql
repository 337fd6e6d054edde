-- clean order items: what the ladle job of the same name returns,
-- stated in DuckDB SQL over the source tables registered as views.
WITH clean_items AS (
  SELECT order_id, customer_id, pizza_id,
         CASE WHEN exclusions IS NULL OR exclusions = 'null' THEN '' ELSE exclusions END AS exclusions,
         CASE WHEN extras IS NULL OR extras = 'null' THEN '' ELSE extras END AS extras,
         order_time
  FROM customer_orders
)
SELECT * FROM clean_items
