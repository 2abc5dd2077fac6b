, l AS (
  SELECT order_item_id, shipping_mode_std AS m, delivery_status, days_for_shipping_real, order_date, ship_date,
         CASE shipping_mode_std WHEN 'Same Day' THEN 'Same-Day Express' WHEN 'First Class' THEN 'Major DC Pallet Drop'
              ELSE 'Regional Fragmented Delivery' END AS delivery_type,
         CASE shipping_mode_std WHEN 'Same Day' THEN 8.50 WHEN 'First Class' THEN 5.00 WHEN 'Second Class' THEN 3.00
              WHEN 'Standard Class' THEN 1.75 ELSE 2.00 END::DOUBLE AS base_freight_cost,
         CASE shipping_mode_std WHEN 'Same Day' THEN 1 WHEN 'First Class' THEN 3 WHEN 'Second Class' THEN 5
              WHEN 'Standard Class' THEN 7 ELSE 7 END AS sla_target_days
  FROM silver)
SELECT order_item_id, delivery_type, base_freight_cost, round(base_freight_cost * 0.08, 4) AS fuel_surcharge,
       CASE delivery_type WHEN 'Same-Day Express' THEN 4.00 WHEN 'Major DC Pallet Drop' THEN 2.50 ELSE 1.50 END::DOUBLE AS warehouse_handling_fee,
       base_freight_cost + round(base_freight_cost * 0.08, 4)
         + CASE delivery_type WHEN 'Same-Day Express' THEN 4.00 WHEN 'Major DC Pallet Drop' THEN 2.50 ELSE 1.50 END::DOUBLE AS total_logistics_cost,
       CAST(sla_target_days AS INTEGER) AS sla_target_days, 0.02 AS sla_penalty_pct_per_day, order_date, ship_date,
       CAST(ship_date + sla_target_days AS DATE) AS expected_delivery_date,
       CASE WHEN delivery_status IS DISTINCT FROM 'Shipping canceled'
            THEN CAST(ship_date + coalesce(days_for_shipping_real, 0) AS DATE) END AS actual_delivery_date,
       CASE delivery_status WHEN 'Late delivery' THEN 'In Transit - Late' WHEN 'Advance shipping' THEN 'In Transit - On Time'
            WHEN 'Shipping on time' THEN 'In Transit - On Time' WHEN 'Shipping canceled' THEN 'Backordered / Canceled'
            ELSE 'Unknown' END AS pipeline_status
FROM l
