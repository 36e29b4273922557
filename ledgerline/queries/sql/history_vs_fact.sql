WITH s AS (
  SELECT DISTINCT * FROM summary_history WHERE aggregation_date = (SELECT MAX(aggregation_date) FROM summary_history)),
f AS (SELECT region, product_id, CAST(SUM(quantity) AS BIGINT) AS q, CAST(SUM(CAST(sale_amount AS DECIMAL(18,2))) AS DOUBLE) AS a FROM fact_sales GROUP BY region, product_id)
SELECT CASE WHEN s.product_id IS NOT NULL THEN s.region ELSE f.region END AS region,
       COALESCE(s.product_id, f.product_id) AS product_id,
       s.total_quantity AS snapshot_quantity, f.q AS fact_quantity,
       s.total_amount AS snapshot_amount, f.a AS fact_amount,
       (s.product_id IS NOT NULL AND f.product_id IS NOT NULL
        AND s.total_quantity IS NOT DISTINCT FROM f.q
        AND ROUND(s.total_amount, 2) IS NOT DISTINCT FROM ROUND(f.a, 2)) AS matches
FROM s FULL OUTER JOIN f ON s.region IS NOT DISTINCT FROM f.region AND s.product_id = f.product_id
