SELECT region, product_id,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       CAST(SUM(CAST(sale_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_amount,
       CAST(SUM(CAST(sale_amount AS DECIMAL(18,2))) AS DOUBLE) / NULLIF(COUNT(sale_amount), 0) AS average_sale_amount, TIMESTAMP '2026-09-01 12:45:00' AS aggregation_date
FROM fact_sales
WHERE NOT EXISTS (SELECT 1 FROM summary_history WHERE aggregation_date = TIMESTAMP '2026-09-01 12:45:00')
GROUP BY region, product_id
