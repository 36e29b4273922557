WITH d AS (SELECT batch_id, COUNT(*) AS distinct_rows FROM (SELECT DISTINCT * FROM sale_batches) GROUP BY 1)
SELECT b.batch_id, COUNT(*) AS "rows", ANY_VALUE(d.distinct_rows) AS distinct_rows,
       COUNT(DISTINCT sale_id) AS distinct_keys,
       COUNT(*) FILTER (WHERE sale_id IS NULL) AS null_key_rows,
       COUNT(*) FILTER (WHERE quantity IS NULL) AS null_quantity,
       COUNT(*) FILTER (WHERE sale_date IS NULL) AS null_sale_date,
       COUNT(*) FILTER (WHERE sale_amount IS NULL) AS null_sale_amount,
       COUNT(*) FILTER (WHERE region IS NULL) AS null_region,
       MIN(sale_date) AS min_sale_date, MAX(sale_date) AS max_sale_date
FROM sale_batches b JOIN d ON d.batch_id = b.batch_id GROUP BY b.batch_id
