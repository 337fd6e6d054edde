-- first purchase: what the ladle job of the same name returns,
-- stated in DuckDB SQL over the source tables registered as views.
WITH ranked AS (
  SELECT p.customer_id, m.product_name,
         ROW_NUMBER() OVER (PARTITION BY p.customer_id
                            ORDER BY p.order_date ASC NULLS LAST, p.product_id ASC) AS rn
  FROM purchases p JOIN menu m ON p.product_id = m.product_id
)
SELECT customer_id, product_name, CAST(1 AS BIGINT) AS item_order FROM ranked WHERE rn = 1
