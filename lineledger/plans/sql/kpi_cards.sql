, f AS (SELECT * FROM lines WHERE year IS NULL OR year <> 2018),
pc AS (SELECT customer_id, count(DISTINCT order_id) AS n FROM f WHERE customer_id IS NOT NULL GROUP BY customer_id),
g AS (
  SELECT sum(net_sales) AS net_sales, sum(profit) AS profit, sum(discount_amount) AS discount_amount,
         sum(gross_sales) AS gross_sales,
         2.5 * count(DISTINCT order_id) + 0.5 * coalesce(sum(quantity), 0)
           + coalesce(sum(quantity * CASE shipping_mode WHEN 'Same Day' THEN 8 WHEN 'First Class' THEN 5
                                                        WHEN 'Second Class' THEN 3 ELSE 1.5 END), 0) AS total_cts,
         nullif(count(DISTINCT order_id), 0) AS fulfilment_orders,
         nullif(count(DISTINCT order_id) FILTER (WHERE late_delivery_risk = 1), 0) AS late_orders,
         avg(days_for_shipping_real) AS avg_days_real
  FROM f)
SELECT net_sales, profit, profit / nullif(net_sales, 0) AS gross_margin_pct, discount_amount,
       discount_amount / nullif(gross_sales, 0) AS effective_discount_rate, total_cts,
       total_cts / nullif(net_sales, 0) AS cts_pct, fulfilment_orders, late_orders / fulfilment_orders AS late_rate,
       avg_days_real, (SELECT nullif(count(*), 0) FROM pc) AS active_customers,
       (SELECT nullif(count(*) FILTER (WHERE n >= 2), 0) / nullif(count(*), 0) FROM pc) AS repeat_rate
FROM g
