-- time to join curve: counts the customers still followed at each number of days.
WITH customers AS (
  SELECT customer_id, min(order_date) AS start, (SELECT max(order_date) FROM purchases) AS last_day,
         (SELECT min(join_date) FROM members m WHERE m.customer_id = p.customer_id) AS join_date
  FROM purchases p GROUP BY customer_id
), followed AS (
  SELECT least(coalesce(join_date, last_day), last_day) - start AS days, coalesce(join_date <= last_day, false) AS joined
  FROM customers WHERE start IS NOT NULL AND (join_date IS NULL OR join_date >= start)
), steps AS (
  SELECT s.days, count(*) AS at_risk, count(*) FILTER (WHERE f.joined AND f.days = s.days) AS joined
  FROM (SELECT DISTINCT days FROM followed WHERE joined) s JOIN followed f ON f.days >= s.days
  GROUP BY s.days
)
SELECT CAST(days AS INTEGER) AS days, at_risk, joined,
       product(1 - joined / at_risk) OVER (ORDER BY days) AS share_not_joined
FROM steps
