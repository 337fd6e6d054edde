-- load loyalty tables: what the ladle job of the same name returns,
-- stated in DuckDB SQL over the source tables registered as views.
SELECT 'purchases' AS table_name, COUNT(*) AS rows_read, COUNT(*) AS rows_written FROM purchases
UNION ALL
SELECT 'menu' AS table_name, COUNT(*) AS rows_read, COUNT(*) AS rows_written FROM menu
UNION ALL
SELECT 'members' AS table_name, COUNT(*) AS rows_read, COUNT(*) AS rows_written FROM members
