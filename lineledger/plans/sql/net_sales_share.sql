, g AS (SELECT category_name, product_name, sum(net_sales) AS net_sales FROM lines GROUP BY 1, 2)
SELECT category_name, product_name, net_sales,
       net_sales / nullif(sum(net_sales) OVER (PARTITION BY category_name), 0) AS share
FROM g
