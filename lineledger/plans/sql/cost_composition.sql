, f AS (SELECT * FROM lines WHERE year IS NULL OR year <> 2018)
SELECT category_name AS member,
       2.5 * count(DISTINCT order_id) + 0.5 * coalesce(sum(quantity), 0) AS handling_cost,
       sum(quantity * CASE shipping_mode WHEN 'Same Day' THEN 8 WHEN 'First Class' THEN 5
                                         WHEN 'Second Class' THEN 3 ELSE 1.5 END) AS freight_cost
FROM f GROUP BY category_name
