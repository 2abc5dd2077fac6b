, f AS (SELECT *, quantity * CASE shipping_mode WHEN 'Same Day' THEN 8 WHEN 'First Class' THEN 5 WHEN 'Second Class' THEN 3 ELSE 1.5 END AS fu FROM lines),
g AS (
  SELECT market,
         nullif(count(DISTINCT order_id) FILTER (WHERE late_delivery_risk = 1), 0) / nullif(count(DISTINCT order_id), 0) AS lr,
         sum(discount_amount) / nullif(sum(gross_sales), 0) AS dr,
         (2.5 * count(DISTINCT order_id) + 0.5 * coalesce(sum(quantity), 0) + coalesce(sum(fu), 0)) / nullif(sum(net_sales), 0) AS cp,
         sum(profit) - (2.5 * count(DISTINCT order_id) + 0.5 * coalesce(sum(quantity), 0) + coalesce(sum(fu), 0)) AS ncm
  FROM f GROUP BY market)
SELECT market,
  lr AS late_rate, CASE WHEN lr IS NULL THEN NULL WHEN lr >= 0.60 THEN 'alert' WHEN lr >= 0.45 THEN 'warn' ELSE 'ok' END AS late_status,
  dr AS effective_discount_rate, CASE WHEN dr IS NULL THEN NULL WHEN dr >= 0.125 THEN 'alert' WHEN dr >= 0.10 THEN 'warn' ELSE 'ok' END AS discount_status,
  cp AS cts_pct, CASE WHEN cp IS NULL THEN NULL WHEN cp > 0.12 THEN 'alert' WHEN cp >= 0.09 THEN 'warn' ELSE 'ok' END AS cts_status,
  ncm AS net_commercial_margin, CASE WHEN ncm IS NULL THEN NULL WHEN ncm < 0 THEN 'alert' ELSE 'ok' END AS margin_status
FROM g
