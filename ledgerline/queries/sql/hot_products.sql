WITH c AS (SELECT product_id, COUNT(*) AS "rows" FROM sale_batches GROUP BY product_id)
SELECT CAST(rk AS INTEGER) AS "rank", product_id, "rows", share FROM (
  SELECT *, ROW_NUMBER() OVER (ORDER BY "rows" DESC, product_id) AS rk,
         CAST("rows" AS DOUBLE) / (SELECT COUNT(*) FROM sale_batches) AS share FROM c)
WHERE rk <= 10
