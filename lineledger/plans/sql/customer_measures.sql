, y AS (SELECT * FROM lines WHERE year = 2017),
pc AS (SELECT market, customer_id, count(DISTINCT order_id) AS n FROM y WHERE customer_id IS NOT NULL
       GROUP BY market, customer_id),
g AS (
  SELECT pc.market, count(*) AS active, count(*) FILTER (WHERE n >= 2) AS rep,
         count(*) FILTER (WHERE first_purchase_date BETWEEN DATE '2017-01-01' AND DATE '2017-12-31') AS new_c,
         count(*) FILTER (WHERE first_purchase_date < DATE '2017-01-01') AS ret
  FROM pc LEFT JOIN cohort USING (customer_id) GROUP BY pc.market),
o AS (SELECT market, count(DISTINCT order_id) AS orders FROM y GROUP BY market)
SELECT g.market, nullif(active, 0) AS active_customers, o.orders / nullif(active, 0) AS orders_per_customer,
       nullif(rep, 0) AS repeat_customers, nullif(rep, 0) / nullif(active, 0) AS repeat_rate,
       nullif(new_c, 0) AS new_customers, ret AS returning_customers,
       coalesce(ret / nullif(active, 0), 0) AS returning_pct
FROM g JOIN o ON g.market IS NOT DISTINCT FROM o.market
