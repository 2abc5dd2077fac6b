, c AS (SELECT sales, CASE shipping_mode_std WHEN 'Same Day' THEN 8.50 WHEN 'First Class' THEN 5.00 WHEN 'Second Class' THEN 3.00
                        WHEN 'Standard Class' THEN 1.75 ELSE 2.00 END::DOUBLE AS fr,
               CASE shipping_mode_std WHEN 'Same Day' THEN 4.00 WHEN 'First Class' THEN 2.50 ELSE 1.50 END::DOUBLE AS h
        FROM silver)
SELECT count(*) AS lines, count(*) FILTER (WHERE fr + round(fr * 0.08, 4) + h > sales) AS exceeding,
       count(*) FILTER (WHERE fr + round(fr * 0.08, 4) + h > sales) / count(*) AS share
FROM c
