WITH ins AS (SELECT * EXCLUDE (rn2) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY sale_id ORDER BY batch_id) AS rn2 FROM (
      SELECT * FROM (SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY batch_id, sale_id ORDER BY sale_date ASC NULLS LAST, customer_id ASC NULLS LAST, product_id ASC NULLS LAST, quantity ASC NULLS LAST, sale_amount ASC NULLS LAST, region ASC NULLS LAST) AS rn
    FROM sale_batches) WHERE rn = 1) WHERE sale_id IS NOT NULL AND (region IS NULL OR length(region) <= 20)) v
    WHERE NOT EXISTS (SELECT 1 FROM fact_sales f WHERE f.sale_id = v.sale_id)) WHERE rn2 = 1),
weeks AS (SELECT DISTINCT batch_id AS week, scheduled_at FROM sale_batches),
s AS (SELECT 0 AS loaded_in, quantity, sale_amount, region, product_id FROM fact_sales
      UNION ALL SELECT batch_id, quantity, sale_amount, region, product_id FROM ins)
SELECT weeks.scheduled_at AS aggregation_date, region, product_id,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       CAST(SUM(CAST(sale_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_amount,
       CAST(SUM(CAST(sale_amount AS DECIMAL(18,2))) AS DOUBLE) / NULLIF(COUNT(sale_amount), 0) AS average_sale_amount
FROM weeks JOIN s ON s.loaded_in <= weeks.week
GROUP BY weeks.scheduled_at, region, product_id
