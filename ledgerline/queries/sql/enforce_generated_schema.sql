SELECT batch_id, column_name, CAST(null_rows AS BIGINT) AS null_rows FROM (
  SELECT batch_id,
         COUNT(*) FILTER (WHERE sale_id IS NULL) AS sale_id,
         COUNT(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
         COUNT(*) FILTER (WHERE product_id IS NULL) AS product_id,
         COUNT(*) FILTER (WHERE quantity IS NULL) AS quantity,
         COUNT(*) FILTER (WHERE sale_date IS NULL) AS sale_date,
         COUNT(*) FILTER (WHERE sale_amount IS NULL) AS sale_amount,
         COUNT(*) FILTER (WHERE region IS NULL) AS region
  FROM sale_batches GROUP BY batch_id)
UNPIVOT (null_rows FOR column_name IN (sale_id, customer_id, product_id, quantity, sale_date, sale_amount, region))
