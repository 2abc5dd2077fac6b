SELECT ship_year_month AS year_month, nullif(count(DISTINCT order_id), 0) AS fulfilment_orders_ship,
       nullif(count(DISTINCT order_id) FILTER (WHERE late_delivery_risk = 1), 0) AS late_orders_ship,
       nullif(count(DISTINCT order_id) FILTER (WHERE late_delivery_risk = 1), 0) / nullif(count(DISTINCT order_id), 0) AS late_rate_ship
FROM lines GROUP BY ship_year_month
