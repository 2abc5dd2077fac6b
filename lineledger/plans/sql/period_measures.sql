, days AS (SELECT unnest(generate_series(
      (SELECT min(d) FROM (SELECT order_date AS d FROM silver UNION ALL SELECT ship_date FROM silver)),
      (SELECT max(d) FROM (SELECT order_date AS d FROM silver UNION ALL SELECT ship_date FROM silver)),
      INTERVAL 1 DAY))::DATE AS d),
weeks AS (SELECT date_trunc('week', d)::DATE AS w, min(d) AS s, max(d) AS e FROM days GROUP BY 1),
held AS (
  SELECT DISTINCT w, 'current' AS p, d FROM weeks JOIN days ON d BETWEEN s AND e
  UNION ALL SELECT w, 'mtd', d FROM weeks JOIN days ON d BETWEEN date_trunc('month', e) AND e
  UNION ALL SELECT w, 'ytd', d FROM weeks JOIN days ON d BETWEEN date_trunc('year', e) AND e
  UNION ALL SELECT w, 'rolling_12m', d FROM weeks JOIN days ON d BETWEEN (e + 1)::DATE - INTERVAL 12 MONTH AND e
  UNION ALL SELECT DISTINCT w, 'last_year', (d - INTERVAL 12 MONTH)::DATE FROM weeks JOIN days ON d BETWEEN s AND e),
l AS (SELECT order_date, order_id, customer_id, net_sales, profit, late_delivery_risk AS late FROM lines WHERE order_date IS NOT NULL),
v AS (SELECT w, p, sum(net_sales) AS net_sales, sum(profit) / nullif(sum(net_sales), 0) AS gross_margin_pct,
        nullif(count(DISTINCT order_id), 0)::DOUBLE AS orders, nullif(count(DISTINCT customer_id), 0)::DOUBLE AS active_customers,
        nullif(count(DISTINCT CASE WHEN late = 1 THEN order_id END), 0) / nullif(count(DISTINCT order_id), 0) AS late_rate
      FROM held LEFT JOIN l ON order_date = d GROUP BY w, p),
m AS (SELECT w, p, unnest(['net_sales', 'gross_margin_pct', 'orders', 'active_customers', 'late_rate']) AS measure,
        unnest([net_sales, gross_margin_pct, orders, active_customers, late_rate]) AS value FROM v),
x AS (SELECT measure, w AS week_start, max(value) FILTER (p = 'current') AS current, max(value) FILTER (p = 'mtd') AS mtd,
        max(value) FILTER (p = 'ytd') AS ytd, max(value) FILTER (p = 'last_year') AS last_year,
        max(value) FILTER (p = 'rolling_12m') AS rolling_12m FROM m GROUP BY 1, 2)
SELECT measure, week_start, current, mtd, ytd, last_year, (coalesce(current, 0) - last_year) / nullif(last_year, 0) AS yoy_pct, rolling_12m
FROM x
