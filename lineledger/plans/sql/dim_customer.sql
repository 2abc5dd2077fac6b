SELECT customer_id, customer_segment, customer_country_clean AS customer_country, customer_state_std AS customer_state,
       customer_city_clean AS customer_city, customer_zipcode, latitude, longitude,
       CASE WHEN customer_country_clean IN ('EE. UU.', 'EE.UU.', 'EE UU', 'ESTADOS UNIDOS', 'Estados Unidos', 'United States', 'USA') THEN 'USA' ELSE upper(regexp_replace(regexp_replace(customer_country_clean, '[^\p{L}\p{N} ]', '', 'g'), ' +', ' ', 'g')) END AS customer_country_key,
       upper(regexp_replace(regexp_replace(customer_state_std, '[^\p{L}\p{N} ]', '', 'g'), ' +', ' ', 'g')) AS customer_state_key,
       upper(regexp_replace(regexp_replace(customer_city_clean, '[^\p{L}\p{N} ]', '', 'g'), ' +', ' ', 'g')) AS customer_city_key,
       coalesce(upper(regexp_replace(regexp_replace(customer_zipcode, '[^\p{L}\p{N} ]', '', 'g'), ' +', ' ', 'g')), '') AS customer_zipcode_key
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_ts IS NULL, order_ts DESC, order_item_id DESC) rn
      FROM silver WHERE customer_id IS NOT NULL)
WHERE rn = 1
