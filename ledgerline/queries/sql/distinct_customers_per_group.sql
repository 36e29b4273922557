SELECT region, product_id, COUNT(DISTINCT customer_id) AS customers, COUNT(*) AS sale_rows
FROM fact_sales GROUP BY region, product_id
