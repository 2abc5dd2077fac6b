SELECT market, year, sum(gross_sales) AS gross_sales, sum(net_sales) AS net_sales, sum(profit) AS profit,
       sum(quantity) AS quantity, sum(discount_amount) AS discount_amount,
       nullif(count(DISTINCT order_id), 0) AS orders, nullif(count(DISTINCT order_item_id), 0) AS order_items,
       sum(discount_amount) / nullif(sum(gross_sales), 0) AS effective_discount_rate,
       avg(discount_rate) AS avg_discount_rate,
       sum(profit) / nullif(sum(net_sales), 0) AS gross_margin_pct,
       sum(net_sales) / nullif(count(DISTINCT order_id), 0) AS aov,
       sum(net_sales) / nullif(sum(quantity), 0) AS avg_unit_price,
       sum(profit) / nullif(count(DISTINCT order_id), 0) AS profit_per_order,
       sum(quantity) / nullif(count(DISTINCT order_id), 0) AS units_per_order
FROM lines GROUP BY market, year
