WITH q AS (
  SELECT batch_id, sale_id, 'null_key' AS reason FROM sale_batches WHERE sale_id IS NULL
  UNION ALL
  SELECT batch_id, sale_id, 'region_too_long' FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY batch_id, sale_id ORDER BY sale_date ASC NULLS LAST, customer_id ASC NULLS LAST, product_id ASC NULLS LAST, quantity ASC NULLS LAST, sale_amount ASC NULLS LAST, region ASC NULLS LAST) AS rn
    FROM sale_batches WHERE sale_id IS NOT NULL) WHERE rn = 1 AND length(region) > 20)
SELECT batch_id, reason, COUNT(*) AS "rows", COUNT(DISTINCT sale_id) AS keys
FROM q GROUP BY batch_id, reason
