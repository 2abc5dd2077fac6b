, f AS (SELECT * FROM lines WHERE year IS NULL OR year <> 2018),
g AS (
  SELECT discount_band_key, sum(net_sales) AS net_sales, sum(profit) AS profit,
         2.5 * count(DISTINCT order_id) + 0.5 * coalesce(sum(quantity), 0)
           + coalesce(sum(quantity * CASE shipping_mode WHEN 'Same Day' THEN 8 WHEN 'First Class' THEN 5
                                                        WHEN 'Second Class' THEN 3 ELSE 1.5 END), 0) AS total_cts
  FROM f GROUP BY discount_band_key),
labels AS (SELECT * FROM (VALUES (1, '0% (No Discount)'), (2, '>0% to 5%'), (3, '>5% to 10%'), (4, '>10% to 15%'),
                                  (5, '>15% to 20%'), (6, '>20% to 25%')) t(k, label))
SELECT CAST(discount_band_key AS BIGINT) AS discount_band_key, labels.label AS discount_band_label, net_sales, profit,
       profit / nullif(net_sales, 0) AS gross_margin_pct, (profit - total_cts) / nullif(net_sales, 0) AS net_commercial_margin_pct
FROM g LEFT JOIN labels ON labels.k = g.discount_band_key
