-- Reference (DuckDB) CTEs over the landed tables: merged corrections, Silver lines with their
-- standardised, keyed and repaired texts, the dimension labels, and labelled lines.
-- Query files start with this prefix and add their own CTEs and final SELECT.
WITH upd AS (SELECT DISTINCT field, bad_value, good_value FROM text_fix_updates),
conflict AS (SELECT field, bad_value FROM upd GROUP BY field, bad_value HAVING count(DISTINCT good_value) > 1),
accepted AS (
  SELECT u.* FROM upd u
  WHERE NOT EXISTS (SELECT 1 FROM conflict c WHERE c.field = u.field AND c.bad_value = u.bad_value)),
fixes AS (
  SELECT t.field, t.bad_value, t.good_value FROM (SELECT DISTINCT field, bad_value, good_value FROM text_fixes) t
  WHERE NOT EXISTS (SELECT 1 FROM accepted a WHERE a.field = t.field AND a.bad_value = t.bad_value)
  UNION ALL SELECT field, bad_value, good_value FROM accepted),
parsed AS (
  SELECT r.*,
    CASE WHEN regexp_full_match(order_date_dateorders, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
         THEN try_strptime(order_date_dateorders, '%m/%d/%Y %H:%M') END AS order_ts,
    CASE WHEN regexp_full_match(shipping_date_dateorders, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
         THEN try_strptime(shipping_date_dateorders, '%m/%d/%Y %H:%M') END AS ship_ts
  FROM order_lines_raw r),
std AS (
  SELECT p.*, CAST(order_ts AS DATE) AS order_date, CAST(ship_ts AS DATE) AS ship_date,
    regexp_replace(regexp_replace(market, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS market_std,
    regexp_replace(regexp_replace(order_region, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS order_region_std,
    regexp_replace(regexp_replace(shipping_mode, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS shipping_mode_std,
    regexp_replace(regexp_replace(order_country, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS order_country_std,
    regexp_replace(regexp_replace(order_state, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS order_state_std,
    regexp_replace(regexp_replace(order_city, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS order_city_std,
    regexp_replace(regexp_replace(customer_country, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS customer_country_std,
    regexp_replace(regexp_replace(customer_state, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS customer_state_std,
    regexp_replace(regexp_replace(customer_city, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS customer_city_std
  FROM parsed p),
silver AS (
  SELECT s.*,
    upper(regexp_replace(regexp_replace(market_std, '[^\p{L}\p{N} ]', '', 'g'), ' +', ' ', 'g')) AS market_key,
    upper(regexp_replace(regexp_replace(order_region_std, '[^\p{L}\p{N} ]', '', 'g'), ' +', ' ', 'g')) AS order_region_key,
    upper(regexp_replace(regexp_replace(shipping_mode_std, '[^\p{L}\p{N} ]', '', 'g'), ' +', ' ', 'g')) AS shipping_mode_key,
    coalesce(fc.good_value, s.order_country_std) AS order_country_clean,
    coalesce(fy.good_value, s.order_city_std) AS order_city_clean,
    coalesce(cc.good_value, s.customer_country_std) AS customer_country_clean,
    coalesce(cy.good_value, s.customer_city_std) AS customer_city_clean,
    CASE WHEN days_for_shipping_real > days_for_shipment_scheduled THEN 1 ELSE 0 END AS is_late_by_days
  FROM std s
  LEFT JOIN (SELECT * FROM fixes WHERE field = 'country') fc ON fc.bad_value = s.order_country_std
  LEFT JOIN (SELECT * FROM fixes WHERE field = 'city') fy ON fy.bad_value = s.order_city_std
  LEFT JOIN (SELECT * FROM fixes WHERE field = 'country') cc ON cc.bad_value = s.customer_country_std
  LEFT JOIN (SELECT * FROM fixes WHERE field = 'city') cy ON cy.bad_value = s.customer_city_std),
chan AS (
  SELECT market_key, order_region_key, shipping_mode_key, market_std AS market, order_region_std AS order_region,
         shipping_mode_std AS ch_mode
  FROM (SELECT *, row_number() OVER (PARTITION BY market_key, order_region_key, shipping_mode_key
                                     ORDER BY order_ts IS NULL, order_ts DESC, order_item_id DESC) AS rn FROM silver)
  WHERE rn = 1),
cat AS (
  SELECT category_id, category_name FROM (
    SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY order_ts IS NULL, order_ts DESC, order_item_id DESC) rn
    FROM parsed WHERE category_id IS NOT NULL) WHERE rn = 1),
dept AS (
  SELECT department_id, department_name FROM (
    SELECT *, row_number() OVER (PARTITION BY department_id ORDER BY order_ts IS NULL, order_ts DESC, order_item_id DESC) rn
    FROM parsed WHERE department_id IS NOT NULL) WHERE rn = 1),
prod AS (
  SELECT product_card_id, product_name FROM (
    SELECT *, row_number() OVER (PARTITION BY product_card_id ORDER BY order_ts IS NULL, order_ts DESC, order_item_id DESC) rn
    FROM silver WHERE product_card_id IS NOT NULL) WHERE rn = 1),
cust AS (
  SELECT customer_id, customer_segment FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_ts IS NULL, order_ts DESC, order_item_id DESC) rn
    FROM silver WHERE customer_id IS NOT NULL) WHERE rn = 1),
cohort AS (SELECT customer_id, min(order_date) AS first_purchase_date FROM silver
           WHERE customer_id IS NOT NULL GROUP BY customer_id),
lines AS (
  SELECT s.order_item_id, s.order_id, s.customer_id, s.sales AS gross_sales, s.order_item_total AS net_sales,
         s.order_profit_per_order AS profit, s.order_item_quantity AS quantity,
         s.order_item_discount AS discount_amount, s.order_item_discount_rate AS discount_rate,
         s.days_for_shipping_real, s.days_for_shipment_scheduled,
         s.days_for_shipping_real - s.days_for_shipment_scheduled AS shipping_days_variance,
         s.late_delivery_risk, s.delivery_status, s.order_date, s.ship_date,
         year(s.order_date) AS year, strftime(s.order_date, '%Y-%m') AS year_month,
         strftime(s.ship_date, '%Y-%m') AS ship_year_month,
         CASE WHEN round(s.order_item_discount_rate, 4) = 0 THEN 1
              WHEN round(s.order_item_discount_rate, 4) > 0 AND round(s.order_item_discount_rate, 4) <= 0.05 THEN 2
              WHEN round(s.order_item_discount_rate, 4) > 0.05 AND round(s.order_item_discount_rate, 4) <= 0.10 THEN 3
              WHEN round(s.order_item_discount_rate, 4) > 0.10 AND round(s.order_item_discount_rate, 4) <= 0.15 THEN 4
              WHEN round(s.order_item_discount_rate, 4) > 0.15 AND round(s.order_item_discount_rate, 4) <= 0.20 THEN 5
              WHEN round(s.order_item_discount_rate, 4) > 0.20 AND round(s.order_item_discount_rate, 4) <= 0.25 THEN 6
         END AS discount_band_key,
         ch.market, ch.order_region, ch.ch_mode AS shipping_mode,
         s.category_id, cat.category_name, dept.department_name, prod.product_name, cust.customer_segment
  FROM silver s
  LEFT JOIN chan ch ON ch.market_key IS NOT DISTINCT FROM s.market_key
       AND ch.order_region_key IS NOT DISTINCT FROM s.order_region_key
       AND ch.shipping_mode_key IS NOT DISTINCT FROM s.shipping_mode_key
  LEFT JOIN cat ON cat.category_id = s.category_id
  LEFT JOIN dept ON dept.department_id = s.department_id
  LEFT JOIN prod ON prod.product_card_id = s.product_card_id
  LEFT JOIN cust ON cust.customer_id = s.customer_id)
