-- join month cohort activity: what the ladle job of the same name returns,
-- stated in DuckDB SQL over the source tables registered as views.
WITH upserted AS (
  SELECT customer_id, MIN(join_date) AS join_date FROM members GROUP BY customer_id
), enrolled AS (
  SELECT customer_id, join_date, CAST(date_trunc('month', join_date) AS DATE) AS cohort
  FROM upserted WHERE join_date IS NOT NULL
), sizes AS (
  SELECT cohort, COUNT(*) AS cohort_size FROM enrolled GROUP BY cohort
), activity AS (
  SELECT e.cohort,
         CAST((year(p.order_date) * 12 + month(p.order_date))
              - (year(e.join_date) * 12 + month(e.join_date)) AS INTEGER) AS months_since_join,
         COUNT(DISTINCT p.customer_id) AS active_members,
         CAST(SUM(m.price) AS BIGINT) AS spend
  FROM purchases p
  JOIN menu m ON p.product_id = m.product_id
  JOIN enrolled e ON p.customer_id = e.customer_id
  WHERE p.order_date IS NOT NULL
  GROUP BY 1, 2
)
SELECT a.cohort, a.months_since_join, s.cohort_size, a.active_members, a.spend
FROM activity a JOIN sizes s ON a.cohort = s.cohort
