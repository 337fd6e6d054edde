-- upsert members: what the ladle job of the same name returns,
-- stated in DuckDB SQL over the source tables registered as views.
WITH upserted AS (
  SELECT customer_id, MIN(join_date) AS join_date FROM members GROUP BY customer_id
)
SELECT * FROM upserted
