, days AS (SELECT unnest(generate_series(
      (SELECT min(d) FROM (SELECT order_date AS d FROM silver UNION ALL SELECT ship_date FROM silver)),
      (SELECT max(d) FROM (SELECT order_date AS d FROM silver UNION ALL SELECT ship_date FROM silver)),
      INTERVAL 1 DAY)) AS d),
months AS (SELECT DISTINCT strftime(d, '%Y-%m') AS ym, CAST(date_trunc('month', d) AS DATE) AS ms FROM days),
m AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS ms, order_id, max(late_delivery_risk = 1) AS has_late
      FROM lines WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT months.ym AS year_month,
  (SELECT nullif(count(*) FILTER (WHERE has_late), 0) / nullif(count(*), 0) FROM m WHERE m.ms = months.ms) AS late_rate,
  (SELECT nullif(count(DISTINCT order_id) FILTER (WHERE has_late), 0) / nullif(count(DISTINCT order_id), 0)
   FROM m WHERE m.ms BETWEEN months.ms - INTERVAL 2 MONTH AND months.ms) AS late_rate_3m
FROM months
