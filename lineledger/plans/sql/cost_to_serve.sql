, g AS (
  SELECT category_id, category_name, sum(net_sales) AS net_sales, sum(profit) AS profit,
         2.5 * count(DISTINCT order_id) + 0.5 * coalesce(sum(quantity), 0) AS handling_cost,
         sum(quantity * CASE shipping_mode WHEN 'Same Day' THEN 8 WHEN 'First Class' THEN 5
                                           WHEN 'Second Class' THEN 3 ELSE 1.5 END) AS freight_cost,
         0.0 AS moq_penalty
  FROM lines GROUP BY category_id, category_name)
SELECT *, handling_cost + coalesce(freight_cost, 0) + moq_penalty AS total_cts,
       (handling_cost + coalesce(freight_cost, 0) + moq_penalty) / nullif(net_sales, 0) AS cts_pct,
       profit - (handling_cost + coalesce(freight_cost, 0) + moq_penalty) AS net_commercial_margin,
       (profit - (handling_cost + coalesce(freight_cost, 0) + moq_penalty)) / nullif(net_sales, 0) AS net_commercial_margin_pct
FROM g
