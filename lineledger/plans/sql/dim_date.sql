, days AS (SELECT CAST(unnest(generate_series(
      (SELECT min(d) FROM (SELECT order_date AS d FROM silver UNION ALL SELECT ship_date FROM silver)),
      (SELECT max(d) FROM (SELECT order_date AS d FROM silver UNION ALL SELECT ship_date FROM silver)),
      INTERVAL 1 DAY)) AS DATE) AS d)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS date, year(d) AS year, quarter(d) AS quarter,
       month(d) AS month, day(d) AS day, strftime(d, '%Y-%m') AS year_month, CAST(strftime(d, '%Y%m') AS INTEGER) AS month_sort,
       strftime(d, '%B') AS month_name, 'Qtr ' || quarter(d) AS quarter_label, CAST(weekofyear(d) AS INTEGER) AS week_of_year,
       strftime(d, '%A') AS day_name, CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week
FROM days
