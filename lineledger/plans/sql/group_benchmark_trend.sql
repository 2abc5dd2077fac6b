, g AS (SELECT year_month, sum(net_sales) AS net_sales FROM lines WHERE year_month IS NOT NULL GROUP BY year_month),
t AS (SELECT *, CAST(row_number() OVER (ORDER BY year_month) AS INTEGER) AS t FROM g)
SELECT year_month, net_sales, avg(net_sales) OVER () AS group_average, t,
       regr_intercept(net_sales, t) OVER () + regr_slope(net_sales, t) OVER () * t AS trend_value
FROM t
