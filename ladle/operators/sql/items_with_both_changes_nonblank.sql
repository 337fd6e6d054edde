-- items with both changes nonblank: pizzas with both lists filled, once for each hand-over of their order
-- that was not cancelled by one of the two named reasons.
WITH handed_over AS (
  SELECT order_id, count(*) AS times FROM runner_orders
  WHERE coalesce(cancellation, '') NOT IN ('Restaurant Cancellation', 'Customer Cancellation')
  GROUP BY order_id
)
SELECT CAST(sum(times * CAST(coalesce(exclusions NOT IN ('', 'null') AND extras NOT IN ('', 'null'), false)
                             AS INTEGER)) AS BIGINT) AS pizza_count
FROM customer_orders JOIN handed_over USING (order_id)
