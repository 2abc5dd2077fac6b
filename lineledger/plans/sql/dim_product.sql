SELECT product_card_id, product_name, product_category_id, category_id, department_id, product_price AS catalog_price,
       product_description, CAST(product_status AS BIGINT) AS product_status
FROM (SELECT *, row_number() OVER (PARTITION BY product_card_id ORDER BY order_ts IS NULL, order_ts DESC, order_item_id DESC) rn
      FROM silver WHERE product_card_id IS NOT NULL)
WHERE rn = 1
