-- member sales all customers: what the ladle job of the same name returns,
-- stated in DuckDB SQL over the source tables registered as views.
WITH member_sales_all AS (
  SELECT p.customer_id, p.order_date, m.product_name, m.price, mb.join_date,
         CASE WHEN p.order_date >= mb.join_date THEN 'X' ELSE '' END AS membership
  FROM purchases p
  JOIN menu m ON p.product_id = m.product_id
  LEFT JOIN members mb ON p.customer_id = mb.customer_id
)
SELECT * FROM member_sales_all
