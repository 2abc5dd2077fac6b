, y AS (SELECT * FROM lines WHERE year = 2017),
pc AS (SELECT customer_segment, customer_id FROM y WHERE customer_id IS NOT NULL GROUP BY 1, 2),
g AS (
  SELECT pc.customer_segment, count(*) AS active, count(*) FILTER (WHERE first_purchase_date < DATE '2017-01-01') AS ret
  FROM pc LEFT JOIN cohort USING (customer_id) GROUP BY 1),
o AS (SELECT customer_segment, count(DISTINCT order_id) AS orders FROM y GROUP BY 1)
SELECT g.customer_segment, coalesce(ret / nullif(active, 0), 0) AS returning_pct, nullif(active, 0) AS active_customers,
       o.orders / nullif(active, 0) AS orders_per_customer,
       CASE WHEN coalesce(ret / nullif(active, 0), 0) < 0.65 THEN 'alert' ELSE 'ok' END AS loyalty_status
FROM g JOIN o ON g.customer_segment IS NOT DISTINCT FROM o.customer_segment
