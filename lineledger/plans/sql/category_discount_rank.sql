, g AS (SELECT category_name, sum(discount_amount) AS discount_amount FROM lines GROUP BY category_name),
names AS (SELECT DISTINCT category_name FROM cat)
SELECT n.category_name, g.discount_amount,
       dense_rank() OVER (ORDER BY coalesce(g.discount_amount, 0) DESC) AS discount_rank
FROM names n LEFT JOIN g ON g.category_name IS NOT DISTINCT FROM n.category_name
