-- takeaway product sets: grows every frequent set by each larger product and counts the baskets again.
WITH RECURSIVE baskets AS (
  SELECT DISTINCT receipt_id, product_id FROM takeaway_items WHERE product_id IN (SELECT product_id FROM menu)
), total AS (
  SELECT count(DISTINCT receipt_id) AS total FROM baskets
), single AS (
  SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id
), sets AS (
  SELECT [product_id] AS ids, list(receipt_id) AS receipts, 1.0::DOUBLE * count(*) / (SELECT total FROM total) AS expected
  FROM baskets GROUP BY product_id
  UNION ALL
  SELECT list_append(s.ids, b.product_id), list(b.receipt_id),
         any_value(s.expected) * any_value(o.n) / (SELECT total FROM total)
  FROM (SELECT ids, expected, unnest(receipts) AS receipt_id FROM sets) s
  JOIN baskets b ON b.receipt_id = s.receipt_id AND b.product_id > s.ids[-1]
  JOIN single o ON o.product_id = b.product_id
  GROUP BY s.ids, b.product_id
  HAVING count(*) >= 5 AND count(*) * 1000 >= (SELECT total FROM total)
)
SELECT array_to_string(ids, ',') AS product_ids, CAST(len(ids) AS INTEGER) AS set_size, len(receipts) AS baskets,
       len(receipts) / total AS support, len(receipts) / total / expected AS lift
FROM sets, total WHERE len(ids) >= 3
