SELECT batch_id, rule, CAST(violations AS BIGINT) AS violations FROM (
  SELECT batch_id,
         COUNT(*) FILTER (WHERE sale_id IS NULL) AS null_key,
         COUNT(sale_id) - COUNT(DISTINCT sale_id) AS repeated_key,
         COUNT(*) FILTER (WHERE length(region) > 20) AS region_too_long
  FROM sale_batches GROUP BY batch_id)
UNPIVOT (violations FOR rule IN (null_key, repeated_key, region_too_long))
