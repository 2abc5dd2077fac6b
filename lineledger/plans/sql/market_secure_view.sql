SELECT market, sum(net_sales) AS net_sales,
       nullif(count(DISTINCT order_id) FILTER (WHERE late_delivery_risk = 1), 0) / nullif(count(DISTINCT order_id), 0) AS late_rate
FROM lines WHERE market IS NOT NULL GROUP BY market
