, held AS (SELECT DISTINCT order_id, product_card_id AS p FROM order_lines_raw WHERE product_card_id IS NOT NULL),
n AS (SELECT p, count(*) AS orders FROM held GROUP BY p)
SELECT a.p AS product_a, b.p AS product_b, count(*) AS orders_together, any_value(na.orders) AS orders_a, any_value(nb.orders) AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM order_lines_raw) / (any_value(na.orders) * any_value(nb.orders)) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.p < b.p JOIN n na ON na.p = a.p JOIN n nb ON nb.p = b.p
GROUP BY a.p, b.p
