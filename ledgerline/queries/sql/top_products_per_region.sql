WITH t AS (
  SELECT region, product_id, CAST(SUM(CAST(sale_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_amount FROM fact_sales
  GROUP BY region, product_id HAVING COUNT(sale_amount) > 0)
SELECT region, CAST(rk AS INTEGER) AS "rank", product_id, total_amount FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY region ORDER BY total_amount DESC, product_id) AS rk FROM t)
WHERE rk <= 5
