WITH h AS (SELECT DISTINCT COALESCE(region, '') AS region, product_id,
       COALESCE(total_quantity, 0) AS total_quantity,
       COALESCE(total_amount, 0) AS total_amount,
       COALESCE(average_sale_amount, 0) AS average_sale_amount,
       date_trunc('second', aggregation_date) AS aggregation_date FROM summary_history)
SELECT w.region, w.product_id, w.total_quantity, w.total_amount, w.average_sale_amount, w.aggregation_date, COUNT(*) AS copies
FROM warehouse_summary w
WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.region = w.region AND h.product_id = w.product_id
                  AND h.total_quantity = w.total_quantity AND h.total_amount = w.total_amount
                  AND h.average_sale_amount = w.average_sale_amount AND h.aggregation_date = w.aggregation_date)
GROUP BY ALL
