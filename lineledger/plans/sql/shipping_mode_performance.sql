, f AS (SELECT *, quantity * CASE shipping_mode WHEN 'Same Day' THEN 8 WHEN 'First Class' THEN 5 WHEN 'Second Class' THEN 3 ELSE 1.5 END AS fu FROM lines WHERE year IS NULL OR year <> 2018)
SELECT shipping_mode, avg(days_for_shipping_real) AS avg_days_real, avg(days_for_shipment_scheduled) AS avg_days_scheduled,
       avg(days_for_shipping_real) - avg(days_for_shipment_scheduled) AS shipping_gap,
       avg(shipping_days_variance) AS avg_variance, sum(fu) AS freight_cost
FROM f GROUP BY shipping_mode
