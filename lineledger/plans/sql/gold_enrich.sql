SELECT * FROM (VALUES
  ('product_physicals', (SELECT count(DISTINCT product_card_id) FROM silver)),
  ('fulfilment_logistics', (SELECT count(*) FROM silver)),
  ('sales_margin', (SELECT count(*) FROM silver)),
  ('contract_terms', 9)) t(table_name, row_count)
