-- spend per visit by status: what the ladle job of the same name returns,
-- stated in DuckDB SQL over the source tables registered as views.
WITH upserted AS (
  SELECT customer_id, MIN(join_date) AS join_date FROM members GROUP BY customer_id
), daily AS (
  SELECT p.customer_id, p.order_date, COUNT(*) AS items, SUM(m.price) AS spend
  FROM purchases p JOIN menu m ON p.product_id = m.product_id
  WHERE p.order_date IS NOT NULL
  GROUP BY 1, 2
), tagged AS (
  SELECT d.*, CASE WHEN u.join_date IS NULL THEN 'non_member'
                   WHEN d.order_date < u.join_date THEN 'before_joining'
                   ELSE 'after_joining' END AS status
  FROM daily d LEFT JOIN upserted u ON d.customer_id = u.customer_id AND u.join_date IS NOT NULL
)
SELECT status, COUNT(*) AS visit_days, CAST(SUM(items) AS BIGINT) AS items,
       CAST(SUM(spend) AS BIGINT) AS spend,
       CAST(SUM(spend) AS DOUBLE) / COUNT(*) AS spend_per_visit,
       CAST(SUM(items) AS DOUBLE) / COUNT(*) AS items_per_visit
FROM tagged GROUP BY status
