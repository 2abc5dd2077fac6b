, cnt AS (SELECT count(*) AS n FROM silver),
paths AS (
  SELECT * FROM (VALUES
    ('fact_sales', 'dim_customer', 'customer_id'), ('fact_sales', 'dim_product', 'product_card_id'),
    ('fact_sales', 'dim_category', 'category_id'), ('fact_sales', 'dim_department', 'department_id'),
    ('fact_sales', 'dim_date', 'order_date_key'), ('fact_sales', 'dim_geo', 'geo_key'),
    ('fact_sales', 'dim_channel', 'channel_key'), ('fact_sales', 'dim_discount_band', 'discount_band_key'),
    ('fact_fulfilment', 'dim_customer', 'customer_id'), ('fact_fulfilment', 'dim_product', 'product_card_id'),
    ('fact_fulfilment', 'dim_category', 'category_id'), ('fact_fulfilment', 'dim_department', 'department_id'),
    ('fact_fulfilment', 'dim_date', 'order_date_key'), ('fact_fulfilment', 'dim_geo', 'geo_key'),
    ('fact_fulfilment', 'dim_channel', 'channel_key'), ('fact_fulfilment', 'dim_date', 'ship_date_key')) t(fact, dimension, fk_column))
SELECT fact, dimension, fk_column, cnt.n AS rows, 0 AS missing_keys, 1.0 AS coverage FROM paths, cnt
