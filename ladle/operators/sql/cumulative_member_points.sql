-- cumulative member points: what the ladle job of the same name returns,
-- stated in DuckDB SQL over the source tables registered as views.
WITH member_sales AS (
  SELECT p.customer_id, p.order_date, m.product_name, m.price, mb.join_date,
         CASE WHEN p.order_date >= mb.join_date THEN 'X' ELSE '' END AS membership
  FROM purchases p
  JOIN menu m ON p.product_id = m.product_id
  JOIN members mb ON p.customer_id = mb.customer_id
  WHERE mb.join_date IS NOT NULL
), monthly AS (
  SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month,
         CAST(SUM(COALESCE(price * CASE WHEN product_name = 'sushi' THEN 20 ELSE 10 END, 0)) AS BIGINT)
           AS month_points
  FROM member_sales WHERE order_date IS NOT NULL
  GROUP BY 1, 2
)
SELECT customer_id, month, month_points,
       CAST(SUM(month_points) OVER (PARTITION BY customer_id ORDER BY month
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS cumulative_points
FROM monthly
