, days AS (SELECT unnest(generate_series(
      (SELECT min(d) FROM (SELECT order_date AS d FROM silver UNION ALL SELECT ship_date FROM silver)),
      (SELECT max(d) FROM (SELECT order_date AS d FROM silver UNION ALL SELECT ship_date FROM silver)),
      INTERVAL 1 DAY)) AS d),
months AS (SELECT strftime(d, '%Y-%m') AS ym, CAST(date_trunc('month', d) AS DATE) AS ms, max(d)::DATE AS e FROM days GROUP BY ALL),
l AS (SELECT order_date AS d, CAST(date_trunc('month', order_date) AS DATE) AS ms, order_id, net_sales FROM lines
      WHERE order_date IS NOT NULL)
SELECT months.ym AS year_month,
  (SELECT sum(net_sales) FROM l WHERE l.ms = months.ms) AS net_sales,
  (SELECT nullif(count(DISTINCT order_id), 0) FROM l WHERE l.ms = months.ms) AS orders,
  (SELECT sum(net_sales) FROM l WHERE l.ms BETWEEN date_trunc('year', months.ms) AND months.ms) AS net_sales_ytd,
  (SELECT nullif(count(DISTINCT order_id), 0) FROM l WHERE l.ms BETWEEN date_trunc('year', months.ms) AND months.ms) AS orders_ytd,
  (SELECT sum(net_sales) FROM l WHERE l.ms = months.ms - INTERVAL 12 MONTH
      AND EXISTS (SELECT 1 FROM months p WHERE p.ms = months.ms - INTERVAL 12 MONTH)) AS net_sales_ly,
  ((SELECT sum(net_sales) FROM l WHERE l.ms = months.ms) - (SELECT sum(net_sales) FROM l WHERE l.ms = months.ms - INTERVAL 12 MONTH))
    / nullif((SELECT sum(net_sales) FROM l WHERE l.ms = months.ms - INTERVAL 12 MONTH), 0) AS yoy_pct,
  (SELECT sum(net_sales) FROM l WHERE l.d BETWEEN (months.e + 1)::DATE - INTERVAL 12 MONTH AND months.e) AS net_sales_r12m,
  (SELECT nullif(count(DISTINCT order_id), 0) FROM l WHERE l.d BETWEEN (months.e + 1)::DATE - INTERVAL 12 MONTH AND months.e) AS orders_r12m
FROM months
