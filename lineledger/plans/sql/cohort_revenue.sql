, c AS (SELECT customer_id, CAST(date_trunc('month', first_purchase_date) AS DATE) AS cohort_month FROM cohort
        WHERE first_purchase_date IS NOT NULL),
a AS (SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS activity_month, sum(net_sales) AS net_sales
      FROM lines WHERE order_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1, 2),
g AS (SELECT c.cohort_month, a.activity_month, sum(a.net_sales) AS net_sales, count(*) AS active_customers
      FROM a JOIN c USING (customer_id) WHERE a.activity_month >= c.cohort_month GROUP BY 1, 2)
SELECT cohort_month, activity_month, CAST(date_diff('month', cohort_month, activity_month) AS INTEGER) AS months_since,
       net_sales, active_customers, net_sales / active_customers AS net_sales_per_customer
FROM g
