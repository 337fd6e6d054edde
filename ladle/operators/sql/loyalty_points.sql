-- loyalty points: what the ladle job of the same name returns,
-- stated in DuckDB SQL over the source tables registered as views.
WITH member_sales AS (
  SELECT p.customer_id, p.order_date, m.product_name, m.price, mb.join_date,
         CASE WHEN p.order_date >= mb.join_date THEN 'X' ELSE '' END AS membership
  FROM purchases p
  JOIN menu m ON p.product_id = m.product_id
  JOIN members mb ON p.customer_id = mb.customer_id
  WHERE mb.join_date IS NOT NULL
)
SELECT customer_id,
       CAST(SUM(CASE WHEN product_name = 'sushi' THEN price * 20 ELSE price * 10 END) AS BIGINT) AS total_points
FROM member_sales GROUP BY customer_id
