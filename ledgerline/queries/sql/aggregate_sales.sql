SELECT region, product_id,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       CAST(SUM(CAST(sale_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_amount,
       CAST(SUM(CAST(sale_amount AS DECIMAL(18,2))) AS DOUBLE) / NULLIF(COUNT(sale_amount), 0) AS average_sale_amount
FROM fact_sales
GROUP BY region, product_id
