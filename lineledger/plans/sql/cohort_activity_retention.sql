, c AS (SELECT customer_id, CAST(date_trunc('month', first_purchase_date) AS DATE) AS cohort_month FROM cohort
        WHERE first_purchase_date IS NOT NULL),
a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS activity_month FROM lines
      WHERE order_date IS NOT NULL AND customer_id IS NOT NULL),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
g AS (SELECT c.cohort_month, a.activity_month, count(*) AS active_customers FROM a JOIN c USING (customer_id)
      WHERE a.activity_month >= c.cohort_month GROUP BY 1, 2)
SELECT g.cohort_month, g.activity_month,
       CAST(date_diff('month', g.cohort_month, g.activity_month) AS INTEGER) AS months_since,
       sz.cohort_size, g.active_customers, g.active_customers / sz.cohort_size AS retention
FROM g JOIN sz USING (cohort_month)
