SELECT min(order_item_discount_rate) AS min_discount_rate, max(order_item_discount_rate) AS max_discount_rate,
       min(sales) AS min_gross_sales, max(sales) AS max_gross_sales,
       min(order_profit_per_order) AS min_profit, max(order_profit_per_order) AS max_profit,
       CAST(min(days_for_shipping_real - days_for_shipment_scheduled) AS BIGINT) AS min_variance,
       CAST(max(days_for_shipping_real - days_for_shipment_scheduled) AS BIGINT) AS max_variance,
       count(*) FILTER (WHERE late_delivery_risk = 1) AS late_lines
FROM silver
