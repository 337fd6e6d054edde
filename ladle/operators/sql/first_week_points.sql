-- first week points: what the ladle job of the same name returns,
-- stated in DuckDB SQL over the source tables registered as views.
WITH member_sales AS (
  SELECT p.customer_id, p.order_date, m.product_name, m.price, mb.join_date,
         CASE WHEN p.order_date >= mb.join_date THEN 'X' ELSE '' END AS membership
  FROM purchases p
  JOIN menu m ON p.product_id = m.product_id
  JOIN members mb ON p.customer_id = mb.customer_id
  WHERE mb.join_date IS NOT NULL
), first_week_sales AS (
  SELECT customer_id, order_date, product_name, price, COUNT(*) AS order_count,
         CASE WHEN order_date BETWEEN join_date AND join_date + 6 THEN 'X' ELSE '' END AS within_first_week
  FROM member_sales
  WHERE order_date < DATE '2021-02-01'
  GROUP BY customer_id, order_date, product_name, price, join_date
)
SELECT customer_id,
       CAST(SUM(price * order_count * 10
                * CASE WHEN within_first_week = 'X' OR product_name = 'sushi' THEN 2 ELSE 1 END) AS BIGINT)
         AS total_points
FROM first_week_sales GROUP BY customer_id
