SELECT region, product_id, total_quantity, total_amount, average_sale_amount, aggregation_date FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY aggregation_date, region, product_id
                                 ORDER BY total_quantity, total_amount, average_sale_amount) AS rn
    FROM (SELECT COALESCE(region, '') AS region, product_id,
       COALESCE(total_quantity, 0) AS total_quantity,
       COALESCE(total_amount, 0) AS total_amount,
       COALESCE(average_sale_amount, 0) AS average_sale_amount,
       date_trunc('second', aggregation_date) AS aggregation_date FROM summary_history) h
    WHERE NOT EXISTS (SELECT 1 FROM warehouse_summary w
                      WHERE w.aggregation_date = h.aggregation_date AND w.region = h.region
                        AND w.product_id = h.product_id)) WHERE rn = 1
