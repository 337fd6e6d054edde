-- order bursts: a customer's orders less than an hour after the one before belong together.
WITH timed AS (
  SELECT customer_id, order_id, order_time,
         order_time - lag(order_time) OVER (PARTITION BY customer_id ORDER BY order_time) >= INTERVAL 1 HOUR AS apart
  FROM customer_orders WHERE order_time IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (WHERE apart) OVER (
    PARTITION BY customer_id ORDER BY order_time RANGE UNBOUNDED PRECEDING) AS burst
  FROM timed
)
SELECT customer_id, min(order_time) AS burst_start, max(order_time) AS burst_end,
       count(DISTINCT order_id) AS orders, count(*) AS pizzas
FROM numbered GROUP BY customer_id, burst
