SELECT shipping_mode,
       nullif(count(DISTINCT order_id), 0) AS fulfilment_orders,
       nullif(count(DISTINCT order_id) FILTER (WHERE late_delivery_risk = 1), 0) AS late_orders,
       nullif(count(DISTINCT order_id) FILTER (WHERE late_delivery_risk = 0), 0) AS on_time_orders,
       nullif(count(DISTINCT order_id) FILTER (WHERE late_delivery_risk = 1), 0) / nullif(count(DISTINCT order_id), 0) AS late_rate,
       nullif(count(DISTINCT order_id) FILTER (WHERE late_delivery_risk = 0), 0) / nullif(count(DISTINCT order_id), 0) AS on_time_rate,
       avg(days_for_shipping_real) AS avg_days_real, avg(days_for_shipment_scheduled) AS avg_days_scheduled,
       avg(shipping_days_variance) AS avg_variance,
       avg(days_for_shipping_real) - avg(days_for_shipment_scheduled) AS shipping_gap,
       avg(greatest(coalesce(shipping_days_variance, 0), 0)) FILTER (WHERE late_delivery_risk = 1) AS avg_late_days,
       nullif(count(DISTINCT order_id) FILTER (WHERE greatest(coalesce(shipping_days_variance, 0), 0) >= 3), 0)
         / nullif(count(DISTINCT order_id), 0) AS pct_orders_late_3plus
FROM lines GROUP BY shipping_mode
