-- kitchen tickets: every pizza's toppings are listed one by one and put together again.
WITH items AS (
  SELECT row_number() OVER () AS item, * FROM customer_orders
), typed AS (
  SELECT item, 'out' AS kind, trim(unnest(string_split(exclusions, ','))) AS piece FROM items
  UNION ALL
  SELECT item, 'extra', trim(unnest(string_split(extras, ','))) FROM items
), changes AS (
  SELECT item, kind, TRY_CAST(piece AS INTEGER) AS topping_id FROM typed WHERE regexp_full_match(piece, '[0-9]+')
), standard AS (
  SELECT DISTINCT pizza_id, TRY_CAST(piece AS INTEGER) AS topping_id
  FROM (SELECT pizza_id, trim(unnest(string_split(toppings, ','))) AS piece FROM pizza_recipes)
  WHERE regexp_full_match(piece, '[0-9]+')
), used AS (
  SELECT item, topping_id FROM items JOIN standard USING (pizza_id)
  WHERE (item, topping_id) NOT IN (SELECT (item, topping_id) FROM changes WHERE kind = 'out' AND topping_id IS NOT NULL)
  UNION ALL
  SELECT item, topping_id FROM changes WHERE kind = 'extra'
), named AS (
  SELECT item, string_agg(topping_name, ', ' ORDER BY topping_name) AS toppings
  FROM used JOIN pizza_toppings USING (topping_id) GROUP BY item
)
SELECT order_id, pizza_id, pizza_name, coalesce(toppings, '') AS toppings, count(*) AS pizza_count
FROM items LEFT JOIN named USING (item) LEFT JOIN pizza_names USING (pizza_id)
GROUP BY ALL
