, late AS (SELECT DISTINCT market, order_id FROM lines WHERE late_delivery_risk = 1),
g AS (SELECT l.market, sum(net_sales) AS n, sum(profit) AS profit,
             2.5 * count(DISTINCT order_id) + 0.5 * coalesce(sum(quantity), 0) AS handling,
             sum(quantity * CASE shipping_mode WHEN 'Same Day' THEN 8 WHEN 'First Class' THEN 5
                                               WHEN 'Second Class' THEN 3 ELSE 1.5 END) AS fu,
             sum(net_sales) FILTER (WHERE EXISTS (SELECT 1 FROM late x WHERE x.market IS NOT DISTINCT FROM l.market
                                                                       AND x.order_id = l.order_id)) * 0.03 AS pen
      FROM lines l GROUP BY l.market),
grid AS (SELECT CAST(s * 0.05 AS DOUBLE) AS surcharge, CAST(m * 5 AS INTEGER) AS moq, CAST(r * 0.005 AS DOUBLE) AS rebate_shift
         FROM range(11) a(s), range(21) b(m), range(11) c(r)),
x AS (
  SELECT g.market, grid.*, g.fu * (1 + surcharge) AS freight_cost,
         CASE WHEN moq > 0 THEN 25.0 * (SELECT count(*) FROM lines y WHERE y.market IS NOT DISTINCT FROM g.market
                                                                   AND y.quantity < grid.moq) ELSE 0.0 END AS moq_penalty,
         g.handling, g.profit, g.n, g.pen
  FROM grid, g)
SELECT market, surcharge, moq, rebate_shift, freight_cost, moq_penalty,
       handling + coalesce(freight_cost, 0) + moq_penalty AS total_cts,
       profit - (handling + coalesce(freight_cost, 0) + moq_penalty) AS net_commercial_margin,
       CASE WHEN n > 5000000 THEN n * 0.05 WHEN n > 1000000 THEN n * 0.03 ELSE n * 0.01 END + n * rebate_shift AS rebate_accrual,
       profit - (handling + coalesce(freight_cost, 0) + moq_penalty) - coalesce(pen, 0)
         - (CASE WHEN n > 5000000 THEN n * 0.05 WHEN n > 1000000 THEN n * 0.03 ELSE n * 0.01 END + n * rebate_shift) AS true_net_profit
FROM x
