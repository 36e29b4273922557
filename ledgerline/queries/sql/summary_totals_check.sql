WITH g AS (
  SELECT region, product_id, SUM(quantity) AS q, SUM(CAST(sale_amount AS DECIMAL(18,2))) AS a
  FROM fact_sales GROUP BY region, product_id),
f AS (SELECT COUNT(*) AS fact_rows, CAST(SUM(quantity) AS BIGINT) AS fact_quantity, CAST(SUM(CAST(sale_amount AS DECIMAL(18,2))) AS DOUBLE) AS fact_amount FROM fact_sales),
s AS (SELECT COUNT(*) AS n_groups, CAST(SUM(q) AS BIGINT) AS summary_quantity,
             CAST(SUM(CAST(CAST(a AS DOUBLE) AS DECIMAL(38,2))) AS DOUBLE) AS summary_amount FROM g)
SELECT fact_rows, fact_quantity, fact_amount, n_groups AS "groups", summary_quantity, summary_amount,
       (fact_quantity IS NOT DISTINCT FROM summary_quantity AND fact_amount IS NOT DISTINCT FROM summary_amount) AS matches
FROM f, s
