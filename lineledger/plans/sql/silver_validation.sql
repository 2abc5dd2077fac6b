SELECT (SELECT count(*) FROM order_lines_raw) AS raw_rows, count(*) AS silver_rows,
  count(*) FILTER (WHERE order_ts IS NULL) AS null_order_ts, count(*) FILTER (WHERE ship_ts IS NULL) AS null_ship_ts,
  count(*) FILTER (WHERE order_item_id IS NULL OR order_id IS NULL OR customer_id IS NULL OR product_card_id IS NULL) AS null_ids,
  count(DISTINCT order_item_id) AS distinct_order_items,
  count(*) FILTER (WHERE order_region <> order_region_std) AS region_changed,
  count(*) FILTER (WHERE coalesce(contains(order_country_std, '�'), false) OR coalesce(contains(order_city_std, '�'), false)
                      OR coalesce(contains(customer_country_std, '�'), false) OR coalesce(contains(customer_city_std, '�'), false)) AS corrupt_before,
  count(*) FILTER (WHERE coalesce(contains(order_country_clean, '�'), false) OR coalesce(contains(order_city_clean, '�'), false)
                      OR coalesce(contains(customer_country_clean, '�'), false) OR coalesce(contains(customer_city_clean, '�'), false)) AS corrupt_after,
  count(*) FILTER (WHERE order_zipcode IS NULL) AS null_order_zip, count(*) FILTER (WHERE customer_zipcode IS NULL) AS null_customer_zip
FROM silver
