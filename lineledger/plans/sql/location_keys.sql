-- One key rule for all places: letters, digits and single spaces, in capitals.
, places AS (
  SELECT *, [order_country_std, customer_country_std, order_state_std, order_city_std, order_zipcode,
             customer_state_std, customer_city_std, customer_zipcode] AS place
  FROM silver),
keyed AS (
  SELECT *, [upper(regexp_replace(regexp_replace(p, '[^\p{L}\p{N} ]', '', 'g'), ' +', ' ', 'g')) FOR p IN place] AS k,
         ['EE. UU.', 'EE.UU.', 'EE UU', 'ESTADOS UNIDOS', 'Estados Unidos', 'United States', 'USA'] AS usa
  FROM places)
SELECT order_item_id, market_key, order_region_key, shipping_mode_key,
       if(list_contains(usa, place[1]), 'USA', k[1]) AS order_country_key, k[3] AS order_state_key, k[4] AS order_city_key,
       ifnull(k[5], '') AS order_zipcode_key,
       if(list_contains(usa, place[2]), 'USA', k[2]) AS customer_country_key, k[6] AS customer_state_key, k[7] AS customer_city_key,
       ifnull(k[8], '') AS customer_zipcode_key
FROM keyed
