-- changes per customer nonblank: delivered pizzas of each customer with a filled list and with none.
WITH handed_over AS (
  SELECT order_id, count(*) AS times FROM runner_orders
  WHERE coalesce(cancellation, '') NOT IN ('Restaurant Cancellation', 'Customer Cancellation')
  GROUP BY order_id
), pizzas AS (
  SELECT customer_id, times,
         list_bool_or([list_text NOT IN ('', 'null') FOR list_text IN [exclusions, extras]]) IS TRUE AS changed
  FROM customer_orders JOIN handed_over USING (order_id)
)
SELECT customer_id, CAST(coalesce(sum(times) FILTER (changed), 0) AS BIGINT) AS changes,
       CAST(coalesce(sum(times) FILTER (NOT changed), 0) AS BIGINT) AS no_change
FROM pizzas GROUP BY customer_id
