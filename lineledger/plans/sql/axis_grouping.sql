, a AS (
  SELECT 'category' AS axis, category_name AS member, net_sales, profit FROM lines
  UNION ALL SELECT 'department', department_name, net_sales, profit FROM lines
  UNION ALL SELECT 'shipping_mode', shipping_mode, net_sales, profit FROM lines
  UNION ALL SELECT 'order_region', order_region, net_sales, profit FROM lines)
SELECT axis, member, sum(net_sales) AS net_sales, sum(profit) / nullif(sum(net_sales), 0) AS gross_margin_pct
FROM a GROUP BY axis, member
