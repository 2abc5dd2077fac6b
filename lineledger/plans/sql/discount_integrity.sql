SELECT count(*) AS lines, count(*) FILTER (WHERE order_item_discount > sales) AS discount_above_gross FROM silver
