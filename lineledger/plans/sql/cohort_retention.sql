, c AS (SELECT customer_id, CAST(date_trunc('month', first_purchase_date) AS DATE) AS cohort_month FROM cohort
        WHERE first_purchase_date IS NOT NULL),
act AS (SELECT DISTINCT customer_id FROM lines WHERE year = 2017 AND customer_id IS NOT NULL),
r AS (SELECT c.* FROM c WHERE cohort_month < DATE '2017-01-01' AND customer_id IN (SELECT customer_id FROM act)),
per AS (
  SELECT c.cohort_month, false AS is_total, count(*) AS cohort_size,
         (SELECT nullif(count(*), 0) FROM r WHERE r.cohort_month = c.cohort_month) AS retained_customers
  FROM c GROUP BY c.cohort_month),
tot AS (SELECT CAST(NULL AS DATE), true, (SELECT count(*) FROM c), (SELECT nullif(count(*), 0) FROM r))
SELECT *, retained_customers / cohort_size AS retention FROM (SELECT * FROM per UNION ALL SELECT * FROM tot)
