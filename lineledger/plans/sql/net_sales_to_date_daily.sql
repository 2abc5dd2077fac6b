, days AS (SELECT CAST(unnest(generate_series(
      (SELECT min(d) FROM (SELECT order_date AS d FROM silver UNION ALL SELECT ship_date FROM silver)),
      (SELECT max(d) FROM (SELECT order_date AS d FROM silver UNION ALL SELECT ship_date FROM silver)),
      INTERVAL 1 DAY)) AS DATE) AS d),
daily AS (SELECT order_date AS d, sum(net_sales) AS net_sales FROM lines WHERE order_date IS NOT NULL GROUP BY 1)
SELECT days.d AS date, daily.net_sales,
  sum(daily.net_sales) OVER (PARTITION BY year(days.d), month(days.d) ORDER BY days.d) AS net_sales_mtd,
  sum(daily.net_sales) OVER (PARTITION BY year(days.d) ORDER BY days.d) AS net_sales_ytd
FROM days LEFT JOIN daily ON daily.d = days.d
