, g AS (SELECT market, product_name, sum(net_sales) AS net_sales FROM lines GROUP BY market, product_name),
grid AS (SELECT DISTINCT c.market, p.product_name FROM (SELECT DISTINCT market FROM chan WHERE market IS NOT NULL) c,
         (SELECT DISTINCT product_name FROM prod) p)
SELECT grid.market, grid.product_name, g.net_sales,
       CAST(rank() OVER (PARTITION BY grid.market ORDER BY coalesce(g.net_sales, 0) DESC) AS INTEGER) AS product_rank
FROM grid LEFT JOIN g ON g.market = grid.market AND g.product_name IS NOT DISTINCT FROM grid.product_name
