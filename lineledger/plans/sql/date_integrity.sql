, l AS (
  SELECT order_date, ship_date,
         CAST(ship_date + CASE shipping_mode_std WHEN 'Same Day' THEN 1 WHEN 'First Class' THEN 3 WHEN 'Second Class' THEN 5
                                                 WHEN 'Standard Class' THEN 7 ELSE 7 END AS DATE) AS expected,
         CASE WHEN delivery_status IS DISTINCT FROM 'Shipping canceled'
              THEN CAST(ship_date + coalesce(days_for_shipping_real, 0) AS DATE) END AS actual
  FROM silver)
SELECT count(*) FILTER (WHERE order_date > expected) AS order_after_expected,
       count(*) FILTER (WHERE actual IS NOT NULL AND ship_date IS NULL) AS delivery_without_ship
FROM l
