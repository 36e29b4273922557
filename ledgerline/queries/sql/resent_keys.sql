WITH w AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY batch_id, sale_id ORDER BY sale_date ASC NULLS LAST, customer_id ASC NULLS LAST, product_id ASC NULLS LAST, quantity ASC NULLS LAST, sale_amount ASC NULLS LAST, region ASC NULLS LAST) AS rn
    FROM sale_batches) WHERE rn = 1),
k AS (SELECT * FROM w WHERE sale_id IS NOT NULL),
e AS (SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY sale_id ORDER BY batch_id) AS rn FROM k) WHERE rn = 1)
SELECT k.batch_id, k.sale_id,
       CASE WHEN f.sale_id IS NOT NULL THEN 'stored' ELSE 'earlier_batch' END AS source,
       CASE WHEN f.sale_id IS NOT NULL THEN NOT (k.customer_id IS NOT DISTINCT FROM f.customer_id AND k.product_id IS NOT DISTINCT FROM f.product_id AND k.quantity IS NOT DISTINCT FROM f.quantity AND k.sale_date IS NOT DISTINCT FROM f.sale_date AND k.sale_amount IS NOT DISTINCT FROM f.sale_amount AND k.region IS NOT DISTINCT FROM f.region) ELSE NOT (k.customer_id IS NOT DISTINCT FROM e.customer_id AND k.product_id IS NOT DISTINCT FROM e.product_id AND k.quantity IS NOT DISTINCT FROM e.quantity AND k.sale_date IS NOT DISTINCT FROM e.sale_date AND k.sale_amount IS NOT DISTINCT FROM e.sale_amount AND k.region IS NOT DISTINCT FROM e.region) END AS changed
FROM k LEFT JOIN fact_sales f ON f.sale_id = k.sale_id
JOIN e ON e.sale_id = k.sale_id
WHERE f.sale_id IS NOT NULL OR k.batch_id > e.batch_id
