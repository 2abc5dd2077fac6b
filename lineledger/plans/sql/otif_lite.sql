, o AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, order_id,
               max(coalesce(late_delivery_risk = 1 OR delivery_status = 'Shipping canceled', false)) AS bad
        FROM lines WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT order_month, count(*) AS orders, count(*) FILTER (WHERE NOT bad) AS otif_orders,
       count(*) FILTER (WHERE NOT bad) / count(*) AS otif_rate
FROM o GROUP BY order_month
