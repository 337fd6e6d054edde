-- first after join: what the ladle job of the same name returns,
-- stated in DuckDB SQL over the source tables registered as views.
WITH member_sales AS (
  SELECT p.customer_id, p.order_date, m.product_name, m.price, mb.join_date,
         CASE WHEN p.order_date >= mb.join_date THEN 'X' ELSE '' END AS membership
  FROM purchases p
  JOIN menu m ON p.product_id = m.product_id
  JOIN members mb ON p.customer_id = mb.customer_id
  WHERE mb.join_date IS NOT NULL
), ranked AS (
  SELECT customer_id, product_name, order_date,
         RANK() OVER (PARTITION BY customer_id ORDER BY order_date ASC NULLS LAST) AS purchase_order
  FROM member_sales WHERE membership = 'X'
)
SELECT customer_id, product_name, order_date, CAST(purchase_order AS BIGINT) AS purchase_order
FROM ranked WHERE purchase_order = 1
