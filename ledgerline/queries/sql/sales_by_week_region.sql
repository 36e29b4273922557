SELECT CAST(date_trunc('week', sale_date) AS DATE) AS week_start, region, COUNT(*) AS sale_rows,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity, CAST(SUM(CAST(sale_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_amount
FROM fact_sales WHERE sale_date IS NOT NULL
GROUP BY 1, 2
