WITH b AS (SELECT region, COUNT(*) AS n FROM sale_batches GROUP BY 1),
f AS (SELECT region, COUNT(*) AS n FROM fact_sales GROUP BY 1),
j AS (SELECT CASE WHEN b.n IS NOT NULL THEN b.region ELSE f.region END AS region,
             COALESCE(b.n, 0) AS batch_rows, COALESCE(f.n, 0) AS fact_rows
      FROM b FULL OUTER JOIN f ON b.region IS NOT DISTINCT FROM f.region)
SELECT region, CAST(length(region) AS INTEGER) AS char_length, batch_rows, fact_rows,
       COALESCE(region IN ('North', 'South', 'East', 'West'), FALSE) AS canonical,
       COALESCE(length(region) > 20, FALSE) AS too_long
FROM j
