-- member spend uplift: what the ladle job of the same name returns,
-- stated in DuckDB SQL over the source tables registered as views.
WITH upserted AS (
  SELECT customer_id, MIN(join_date) AS join_date FROM members GROUP BY customer_id
), daily AS (
  SELECT p.customer_id, p.order_date, SUM(m.price) AS day_spend
  FROM purchases p JOIN menu m ON p.product_id = m.product_id
  WHERE p.order_date IS NOT NULL
  GROUP BY 1, 2
), stats AS (
  SELECT d.customer_id,
         COUNT(*) FILTER (WHERE d.order_date < u.join_date) AS days_before,
         COUNT(*) FILTER (WHERE d.order_date >= u.join_date) AS days_after,
         CAST(SUM(d.day_spend) FILTER (WHERE d.order_date < u.join_date) AS BIGINT) AS spend_before,
         CAST(SUM(d.day_spend) FILTER (WHERE d.order_date >= u.join_date) AS BIGINT) AS spend_after
  FROM daily d JOIN upserted u ON d.customer_id = u.customer_id
  WHERE u.join_date IS NOT NULL
  GROUP BY d.customer_id
), means AS (
  SELECT *,
         CASE WHEN days_before > 0 THEN CAST(spend_before AS DOUBLE) / days_before END AS mean_before,
         CASE WHEN days_after > 0 THEN CAST(spend_after AS DOUBLE) / days_after END AS mean_after
  FROM stats
)
SELECT *, mean_after - mean_before AS uplift FROM means
