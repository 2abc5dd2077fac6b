SELECT order_item_id, market_std, order_region_std, shipping_mode_std, order_country_std, order_state_std, order_city_std,
       order_zipcode AS order_zipcode_std, customer_country_std, customer_state_std, customer_city_std,
       customer_zipcode AS customer_zipcode_std
FROM silver
