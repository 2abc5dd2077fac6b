SELECT column_name, before, after, before - after AS fixed_rows FROM (
  SELECT 'order_country' AS column_name, count(*) FILTER (WHERE contains(order_country_std, '�')) AS before,
         count(*) FILTER (WHERE contains(order_country_clean, '�')) AS after FROM silver
  UNION ALL SELECT 'order_city', count(*) FILTER (WHERE contains(order_city_std, '�')),
         count(*) FILTER (WHERE contains(order_city_clean, '�')) FROM silver
  UNION ALL SELECT 'customer_country', count(*) FILTER (WHERE contains(customer_country_std, '�')),
         count(*) FILTER (WHERE contains(customer_country_clean, '�')) FROM silver
  UNION ALL SELECT 'customer_city', count(*) FILTER (WHERE contains(customer_city_std, '�')),
         count(*) FILTER (WHERE contains(customer_city_clean, '�')) FROM silver)
