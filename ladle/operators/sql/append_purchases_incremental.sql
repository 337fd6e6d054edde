-- append purchases incremental: what the ladle job of the same name returns,
-- stated in DuckDB SQL over the source tables registered as views.
SELECT customer_id, order_date, product_id FROM purchases
