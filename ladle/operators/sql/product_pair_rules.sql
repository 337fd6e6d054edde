-- Support, confidence and lift of every pair of products bought by a customer on one day.
WITH lines AS (
  SELECT DISTINCT p.customer_id, p.order_date, m.product_id, m.product_name
  FROM purchases p JOIN menu m USING (product_id) WHERE p.order_date IS NOT NULL
), total AS (
  SELECT COUNT(*) AS n FROM (SELECT DISTINCT customer_id, order_date FROM lines)
), single AS (
  SELECT product_id, COUNT(*) AS n FROM (SELECT DISTINCT customer_id, order_date, product_id FROM lines) GROUP BY 1
), pairs AS (
  SELECT a.product_id, b.product_id AS other_product_id, a.product_name, b.product_name AS other_product_name,
         COUNT(*) AS baskets_both
  FROM lines a JOIN lines b ON a.customer_id IS NOT DISTINCT FROM b.customer_id
       AND a.order_date = b.order_date AND a.product_id <> b.product_id
  GROUP BY ALL
)
SELECT p.*, baskets_both / total.n AS support, baskets_both / a.n AS confidence,
       (baskets_both / a.n) / (b.n / total.n) AS lift
FROM pairs p JOIN single a ON a.product_id = p.product_id
JOIN single b ON b.product_id = p.other_product_id CROSS JOIN total
