WITH raw AS (SELECT * FROM sale_batches WHERE batch_id = 7),
c AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY sale_id ORDER BY sale_date ASC NULLS LAST, customer_id ASC NULLS LAST, product_id ASC NULLS LAST, quantity ASC NULLS LAST, sale_amount ASC NULLS LAST, region ASC NULLS LAST) AS rn
    FROM sale_batches WHERE batch_id = 7) WHERE rn = 1),
bad AS (SELECT COUNT(*) AS n FROM c WHERE sale_id IS NULL OR length(region) > 20),
ins AS (SELECT * FROM c WHERE NOT EXISTS (SELECT 1 FROM fact_sales f WHERE f.sale_id = c.sale_id)),
fact AS (SELECT region, product_id, quantity, sale_amount FROM fact_sales UNION ALL SELECT region, product_id, quantity, sale_amount FROM ins),
snap AS (SELECT region, product_id, CAST(SUM(quantity) AS BIGINT) AS total_quantity, CAST(SUM(CAST(sale_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_amount,
                CAST(SUM(CAST(sale_amount AS DECIMAL(18,2))) AS DOUBLE) / NULLIF(COUNT(sale_amount), 0) AS average_sale_amount,
                (SELECT MAX(scheduled_at) FROM raw) AS aggregation_date
         FROM fact GROUP BY region, product_id),
hist AS (SELECT * FROM summary_history UNION ALL SELECT * FROM snap),
pub AS (SELECT DISTINCT h.aggregation_date, h.region, h.product_id FROM (SELECT COALESCE(region, '') AS region, product_id,
       COALESCE(total_quantity, 0) AS total_quantity,
       COALESCE(total_amount, 0) AS total_amount,
       COALESCE(average_sale_amount, 0) AS average_sale_amount,
       date_trunc('second', aggregation_date) AS aggregation_date FROM hist) h
        WHERE NOT EXISTS (SELECT 1 FROM warehouse_summary x WHERE x.aggregation_date = h.aggregation_date
                          AND x.region = h.region AND x.product_id = h.product_id))
SELECT 7 AS batch_id, (SELECT COUNT(*) FROM raw) AS raw_rows, (SELECT COUNT(*) FROM c) AS clean_rows,
       (SELECT n FROM bad) AS violations,
       CASE WHEN (SELECT n FROM bad) = 0 THEN (SELECT COUNT(*) FROM ins) ELSE 0 END AS inserted_rows,
       CASE WHEN (SELECT n FROM bad) = 0 THEN (SELECT COUNT(*) FROM snap) ELSE 0 END AS snapshot_rows,
       CASE WHEN (SELECT n FROM bad) = 0 THEN (SELECT COUNT(*) FROM pub) ELSE 0 END AS published_rows
