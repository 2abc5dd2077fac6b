, y AS (SELECT * FROM lines WHERE year = 2017),
pc AS (SELECT DISTINCT year_month, customer_id FROM y WHERE customer_id IS NOT NULL),
g AS (
  SELECT pc.year_month, count(*) AS active,
         count(*) FILTER (WHERE strftime(first_purchase_date, '%Y-%m') = pc.year_month) AS new_c,
         count(*) FILTER (WHERE first_purchase_date < DATE '2017-01-01') AS ret
  FROM pc LEFT JOIN cohort USING (customer_id) GROUP BY pc.year_month)
SELECT year_month, nullif(active, 0) AS active_customers, nullif(new_c, 0) AS new_customers,
       ret AS returning_customers, coalesce(ret / nullif(active, 0), 0) AS returning_pct
FROM g
