-- co purchase components: what the ladle job of the same name returns,
-- stated in DuckDB SQL over the source tables registered as views.
WITH RECURSIVE baskets AS (
  SELECT DISTINCT customer_id, order_date, product_id FROM purchases
  WHERE order_date IS NOT NULL AND product_id IN (SELECT product_id FROM menu)
), links AS (
  SELECT DISTINCT x.product_id AS a, y.product_id AS b
  FROM baskets x JOIN baskets y ON x.customer_id = y.customer_id AND x.order_date = y.order_date
), reach(src, dst) AS (
  SELECT product_id, product_id FROM menu
  UNION
  SELECT r.src, l.b FROM reach r JOIN links l ON r.dst = l.a
), comp AS (
  SELECT src AS product_id, MIN(dst) AS component FROM reach GROUP BY src
)
SELECT product_id, component, COUNT(*) OVER (PARTITION BY component) AS component_size FROM comp
