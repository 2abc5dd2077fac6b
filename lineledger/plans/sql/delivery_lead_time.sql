, l AS (
  SELECT shipping_mode_std AS shipping_mode, order_date,
         CASE WHEN delivery_status IS DISTINCT FROM 'Shipping canceled'
              THEN CAST(ship_date + coalesce(days_for_shipping_real, 0) AS DATE) END AS actual
  FROM silver)
SELECT shipping_mode, count(*) FILTER (WHERE order_date IS NOT NULL AND actual IS NOT NULL) AS lines,
       avg(date_diff('day', order_date, actual)) FILTER (WHERE order_date IS NOT NULL AND actual IS NOT NULL) AS avg_lead_days
FROM l GROUP BY shipping_mode
