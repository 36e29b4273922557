WITH t AS (
  SELECT customer_id, COUNT(*) AS sale_rows, CAST(SUM(quantity) AS BIGINT) AS total_quantity, CAST(SUM(CAST(sale_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_amount
  FROM fact_sales WHERE customer_id IS NOT NULL
  GROUP BY customer_id HAVING COUNT(sale_amount) > 0)
SELECT CAST(rk AS INTEGER) AS "rank", customer_id, sale_rows, total_quantity, total_amount FROM (
  SELECT *, ROW_NUMBER() OVER (ORDER BY total_amount DESC, customer_id) AS rk FROM t)
WHERE rk <= 100
