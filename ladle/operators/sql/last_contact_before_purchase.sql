-- last contact before purchase: looks up the latest earlier contact day of every purchase.
WITH days AS (
  SELECT customer_id, contact_date,
         coalesce(min(channel) FILTER (WHERE channel <> ''), min(channel)) AS channel
  FROM programme_contacts WHERE contact_date IS NOT NULL GROUP BY customer_id, contact_date
)
SELECT p.customer_id, p.order_date, p.product_id, d.contact_date, d.channel,
       CAST(p.order_date - d.contact_date AS INTEGER) AS days_since_contact
FROM purchases p ASOF LEFT JOIN days d
  ON p.customer_id = d.customer_id AND p.order_date > d.contact_date
