WITH raw AS (SELECT * FROM sale_batches WHERE batch_id = 7),
w AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY sale_id ORDER BY sale_date ASC NULLS LAST, customer_id ASC NULLS LAST, product_id ASC NULLS LAST, quantity ASC NULLS LAST, sale_amount ASC NULLS LAST, region ASC NULLS LAST) AS rn
    FROM sale_batches WHERE batch_id = 7 AND sale_id IS NOT NULL) WHERE rn = 1),
valid AS (SELECT * FROM w WHERE region IS NULL OR length(region) <= 20),
ins AS (SELECT * FROM valid v WHERE NOT EXISTS (SELECT 1 FROM fact_sales f WHERE f.sale_id = v.sale_id)),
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
                          AND x.region = h.region AND x.product_id = h.product_id)),
a AS (SELECT (SELECT COUNT(*) FROM ins) AS inserted_rows, (SELECT COUNT(*) FROM snap) AS snapshot_rows,
             (SELECT COUNT(*) FROM pub) AS published_rows,
             (SELECT COUNT(*) FROM fact_sales) + (SELECT COUNT(*) FROM ins) AS fact_rows,
             (SELECT COUNT(*) FROM summary_history) + (SELECT COUNT(*) FROM snap) AS history_rows,
             (SELECT COUNT(*) FROM warehouse_summary) + (SELECT COUNT(*) FROM pub) AS warehouse_rows)
SELECT 1 AS attempt, inserted_rows, snapshot_rows, published_rows, fact_rows, history_rows, warehouse_rows FROM a
UNION ALL
SELECT 2, 0, 0, 0, fact_rows, history_rows, warehouse_rows FROM a
