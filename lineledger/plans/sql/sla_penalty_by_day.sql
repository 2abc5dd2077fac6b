, l AS (
  SELECT s.order_item_total AS net_sales, ch.market,
         CASE WHEN s.delivery_status = 'Shipping canceled' THEN 0
              ELSE greatest(0, coalesce(s.days_for_shipping_real, 0)
                  - CASE s.shipping_mode_std WHEN 'Same Day' THEN 1 WHEN 'First Class' THEN 3
                                             WHEN 'Second Class' THEN 5 WHEN 'Standard Class' THEN 7 ELSE 7 END - 1)
         END AS late_days
  FROM silver s LEFT JOIN chan ch ON ch.market_key IS NOT DISTINCT FROM s.market_key
       AND ch.order_region_key IS NOT DISTINCT FROM s.order_region_key
       AND ch.shipping_mode_key IS NOT DISTINCT FROM s.shipping_mode_key)
SELECT market, count(*) FILTER (WHERE late_days > 0) AS penalised_lines,
       coalesce(sum(net_sales * 0.02 * late_days), 0) AS penalty_amount, sum(net_sales) AS net_sales
FROM l GROUP BY market
