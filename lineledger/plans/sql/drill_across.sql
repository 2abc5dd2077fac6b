SELECT market, year, sum(net_sales) AS net_sales, nullif(count(DISTINCT order_id), 0) AS orders,
       nullif(count(DISTINCT order_id), 0) AS fulfilment_orders,
       nullif(count(DISTINCT order_id) FILTER (WHERE late_delivery_risk = 1), 0) AS late_orders,
       nullif(count(DISTINCT order_id) FILTER (WHERE late_delivery_risk = 1), 0) / nullif(count(DISTINCT order_id), 0) AS late_rate
FROM lines GROUP BY market, year
