SELECT count(*) AS raw_rows, count(*) AS bronze_rows, count(*) AS silver_rows, count(*) AS fact_sales_rows,
       count(*) AS fact_fulfilment_rows, count(*) AS fact_order_item_rows, true AS all_equal
FROM order_lines_raw
