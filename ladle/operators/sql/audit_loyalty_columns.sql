-- audit loyalty columns: what the ladle job of the same name returns,
-- stated in DuckDB SQL over the source tables registered as views.
SELECT 'purchases' AS table_name, 'customer_id' AS column_name, 'string' AS data_type, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE customer_id IS NULL) AS n_null, CAST(COUNT(*) FILTER (WHERE customer_id = '') AS BIGINT) AS n_blank, CAST(COUNT(*) FILTER (WHERE customer_id IN ('null', 'NaN')) AS BIGINT) AS n_sentinel, CAST(COUNT(*) FILTER (WHERE customer_id <> regexp_replace(customer_id, '^\s+|\s+$', '', 'g')) AS BIGINT) AS n_untrimmed, COUNT(DISTINCT customer_id) AS n_distinct FROM purchases
UNION ALL
SELECT 'purchases' AS table_name, 'order_date' AS column_name, 'date' AS data_type, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE order_date IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_blank, CAST(0 AS BIGINT) AS n_sentinel, CAST(0 AS BIGINT) AS n_untrimmed, COUNT(DISTINCT order_date) AS n_distinct FROM purchases
UNION ALL
SELECT 'purchases' AS table_name, 'product_id' AS column_name, 'int' AS data_type, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE product_id IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_blank, CAST(0 AS BIGINT) AS n_sentinel, CAST(0 AS BIGINT) AS n_untrimmed, COUNT(DISTINCT product_id) AS n_distinct FROM purchases
UNION ALL
SELECT 'menu' AS table_name, 'product_id' AS column_name, 'int' AS data_type, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE product_id IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_blank, CAST(0 AS BIGINT) AS n_sentinel, CAST(0 AS BIGINT) AS n_untrimmed, COUNT(DISTINCT product_id) AS n_distinct FROM menu
UNION ALL
SELECT 'menu' AS table_name, 'product_name' AS column_name, 'string' AS data_type, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE product_name IS NULL) AS n_null, CAST(COUNT(*) FILTER (WHERE product_name = '') AS BIGINT) AS n_blank, CAST(COUNT(*) FILTER (WHERE product_name IN ('null', 'NaN')) AS BIGINT) AS n_sentinel, CAST(COUNT(*) FILTER (WHERE product_name <> regexp_replace(product_name, '^\s+|\s+$', '', 'g')) AS BIGINT) AS n_untrimmed, COUNT(DISTINCT product_name) AS n_distinct FROM menu
UNION ALL
SELECT 'menu' AS table_name, 'price' AS column_name, 'int' AS data_type, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE price IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_blank, CAST(0 AS BIGINT) AS n_sentinel, CAST(0 AS BIGINT) AS n_untrimmed, COUNT(DISTINCT price) AS n_distinct FROM menu
UNION ALL
SELECT 'members' AS table_name, 'customer_id' AS column_name, 'string' AS data_type, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE customer_id IS NULL) AS n_null, CAST(COUNT(*) FILTER (WHERE customer_id = '') AS BIGINT) AS n_blank, CAST(COUNT(*) FILTER (WHERE customer_id IN ('null', 'NaN')) AS BIGINT) AS n_sentinel, CAST(COUNT(*) FILTER (WHERE customer_id <> regexp_replace(customer_id, '^\s+|\s+$', '', 'g')) AS BIGINT) AS n_untrimmed, COUNT(DISTINCT customer_id) AS n_distinct FROM members
UNION ALL
SELECT 'members' AS table_name, 'join_date' AS column_name, 'date' AS data_type, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE join_date IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_blank, CAST(0 AS BIGINT) AS n_sentinel, CAST(0 AS BIGINT) AS n_untrimmed, COUNT(DISTINCT join_date) AS n_distinct FROM members
