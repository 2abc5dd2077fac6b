, terms AS (SELECT * FROM (VALUES
    ('Consumer', 'Bronze', 0, 100000, 0.010), ('Consumer', 'Silver', 100000, 500000, 0.020),
    ('Consumer', 'Gold', 500000, 9999999, 0.030), ('Corporate', 'Bronze', 0, 200000, 0.020),
    ('Corporate', 'Silver', 200000, 1000000, 0.030), ('Corporate', 'Gold', 1000000, 9999999, 0.050),
    ('Home Office', 'Bronze', 0, 50000, 0.010), ('Home Office', 'Silver', 50000, 200000, 0.020),
    ('Home Office', 'Gold', 200000, 9999999, 0.030)) t(seg, tier_label, lo, hi, rebate_pct)),
s AS (SELECT customer_id, CAST(year AS INTEGER) AS year, sum(net_sales) AS annual_spend FROM lines
      WHERE year IS NOT NULL GROUP BY 1, 2)
SELECT s.customer_id, s.year, cust.customer_segment, s.annual_spend, t.tier_label, t.rebate_pct::DOUBLE AS rebate_pct,
       s.annual_spend * t.rebate_pct::DOUBLE AS rebate_amount
FROM s LEFT JOIN cust USING (customer_id)
LEFT JOIN terms t ON t.seg = cust.customer_segment AND t.lo <= s.annual_spend AND s.annual_spend < t.hi
