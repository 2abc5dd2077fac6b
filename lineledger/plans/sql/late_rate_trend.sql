, f AS (SELECT *, quantity * CASE shipping_mode WHEN 'Same Day' THEN 8 WHEN 'First Class' THEN 5 WHEN 'Second Class' THEN 3 ELSE 1.5 END AS fu FROM lines WHERE year IS NULL OR year <> 2018),
m AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS ms, order_id, max(late_delivery_risk = 1) AS has_late
      FROM f WHERE order_date IS NOT NULL GROUP BY 1, 2),
months AS (SELECT DISTINCT ms FROM m),
r AS (
  SELECT strftime(months.ms, '%Y-%m') AS year_month,
    (SELECT nullif(count(*) FILTER (WHERE has_late), 0) / nullif(count(*), 0) FROM m WHERE m.ms = months.ms) AS late_rate,
    (SELECT nullif(count(DISTINCT order_id) FILTER (WHERE has_late), 0) / nullif(count(DISTINCT order_id), 0)
     FROM m WHERE m.ms BETWEEN months.ms - INTERVAL 2 MONTH AND months.ms) AS late_rate_3m
  FROM months)
SELECT year_month, late_rate, late_rate_3m, avg(late_rate) OVER () AS avg_late_benchmark FROM r
