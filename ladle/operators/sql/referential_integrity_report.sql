-- referential integrity report: what the ladle job of the same name returns,
-- stated in DuckDB SQL over the source tables registered as views.
SELECT 'purchase_unknown_product' AS check_name, COUNT(*) AS violations FROM purchases
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM menu WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'purchase_not_member', COUNT(*) FROM purchases p
  WHERE NOT EXISTS (SELECT 1 FROM members m WHERE m.customer_id = p.customer_id)
UNION ALL
SELECT 'member_without_purchase', COUNT(DISTINCT customer_id) FROM members m
  WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM purchases p WHERE p.customer_id = m.customer_id)
UNION ALL
SELECT 'item_unknown_pizza', COUNT(*) FROM customer_orders c
  WHERE pizza_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM pizza_names n WHERE n.pizza_id = c.pizza_id)
UNION ALL
SELECT 'pizza_without_recipe', COUNT(DISTINCT pizza_id) FROM pizza_names n
  WHERE pizza_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM pizza_recipes r WHERE r.pizza_id = n.pizza_id)
UNION ALL
SELECT 'order_without_delivery', COUNT(DISTINCT order_id) FROM customer_orders c
  WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM runner_orders r WHERE r.order_id = c.order_id)
UNION ALL
SELECT 'delivery_without_order', COUNT(*) FROM runner_orders r
  WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_orders c WHERE c.order_id = r.order_id)
UNION ALL
SELECT 'delivery_unknown_runner', COUNT(*) FROM runner_orders o
  WHERE runner_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM runners r WHERE r.runner_id = o.runner_id)
