-- customer loyalty profile: what the ladle job of the same name returns,
-- stated in DuckDB SQL over the source tables registered as views.
WITH base AS (
  SELECT p.customer_id,
         CAST(SUM(m.price) AS BIGINT) AS total_spent,
         COUNT(DISTINCT p.order_date) AS visited_days,
         CAST(SUM(m.price * CASE WHEN m.product_name = 'sushi' THEN 20 ELSE 10 END) AS BIGINT) AS total_points
  FROM purchases p LEFT JOIN menu m ON p.product_id = m.product_id
  GROUP BY p.customer_id
), counts AS (
  SELECT p.customer_id, m.product_name, COUNT(*) AS n
  FROM purchases p JOIN menu m ON p.product_id = m.product_id
  GROUP BY p.customer_id, m.product_name
), fav AS (
  SELECT customer_id, MIN(product_name) AS favourite_product
  FROM (SELECT *, RANK() OVER (PARTITION BY customer_id ORDER BY n DESC) AS r FROM counts)
  WHERE r = 1 GROUP BY customer_id
), joined AS (
  SELECT customer_id, MIN(join_date) AS join_date FROM members GROUP BY customer_id
)
SELECT b.customer_id, b.total_spent, b.visited_days, f.favourite_product, j.join_date,
       j.join_date IS NOT NULL AS is_member, b.total_points
FROM base b
LEFT JOIN fav f ON b.customer_id = f.customer_id
LEFT JOIN joined j ON b.customer_id = j.customer_id
