SELECT cust.customer_id, c.first_purchase_date, CAST(strftime(c.first_purchase_date, '%Y%m%d') AS INTEGER) AS first_order_date_key,
       CAST(date_trunc('month', c.first_purchase_date) AS DATE) AS cohort_month,
       strftime(c.first_purchase_date, '%Y-%m') AS first_purchase_year_month,
       CAST(strftime(c.first_purchase_date, '%Y%m') AS INTEGER) AS first_purchase_year_month_sort
FROM cust LEFT JOIN cohort c USING (customer_id)
