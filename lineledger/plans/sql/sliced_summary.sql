, f AS (SELECT *, quantity * CASE shipping_mode WHEN 'Same Day' THEN 8 WHEN 'First Class' THEN 5 WHEN 'Second Class' THEN 3 ELSE 1.5 END AS fu FROM lines WHERE year IS NULL OR year <> 2018)
SELECT market, sum(net_sales) AS net_sales, nullif(count(DISTINCT order_id), 0) AS orders,
       nullif(count(DISTINCT order_id) FILTER (WHERE late_delivery_risk = 1), 0) / nullif(count(DISTINCT order_id), 0) AS late_rate,
       sum(profit) - (2.5 * count(DISTINCT order_id) + 0.5 * coalesce(sum(quantity), 0) + coalesce(sum(fu), 0)) AS net_commercial_margin
FROM f GROUP BY market
