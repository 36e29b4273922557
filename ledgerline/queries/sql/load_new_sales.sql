WITH c AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY sale_id ORDER BY sale_date ASC NULLS LAST, customer_id ASC NULLS LAST, product_id ASC NULLS LAST, quantity ASC NULLS LAST, sale_amount ASC NULLS LAST, region ASC NULLS LAST) AS rn
    FROM sale_batches WHERE batch_id = 7) WHERE rn = 1),
n AS (SELECT * FROM c WHERE NOT EXISTS (SELECT 1 FROM fact_sales f WHERE f.sale_id = c.sale_id)),
r AS (SELECT (SELECT COUNT(*) FROM c WHERE length(region) > 20) AS region_too_long,
             (SELECT COUNT(*) FROM n WHERE sale_id IS NULL) AS null_key,
             (SELECT COUNT(sale_id) - COUNT(DISTINCT sale_id) FROM n) AS repeated_key,
             (SELECT COUNT(*) FROM n) AS new_rows)
SELECT rule, CAST(violations AS BIGINT) AS violations,
       CAST(CASE WHEN region_too_long + null_key + repeated_key = 0 THEN new_rows ELSE 0 END AS BIGINT) AS inserted_rows
FROM r, LATERAL (VALUES ('region_too_long', region_too_long), ('null_key', null_key), ('repeated_key', repeated_key)) v(rule, violations)
