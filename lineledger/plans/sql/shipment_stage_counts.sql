SELECT CASE delivery_status WHEN 'Late delivery' THEN 'In Transit - Late' WHEN 'Advance shipping' THEN 'In Transit - On Time'
            WHEN 'Shipping on time' THEN 'In Transit - On Time' WHEN 'Shipping canceled' THEN 'Backordered / Canceled'
            ELSE 'Unknown' END AS pipeline_status, count(*) AS line_count
FROM silver GROUP BY 1
