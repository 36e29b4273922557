SELECT sale_id, customer_id, product_id, quantity, sale_date, sale_amount, region, batch_id FROM (SELECT * EXCLUDE (rn2) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY sale_id ORDER BY batch_id) AS rn2 FROM (
      SELECT * FROM (SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY batch_id, sale_id ORDER BY sale_date ASC NULLS LAST, customer_id ASC NULLS LAST, product_id ASC NULLS LAST, quantity ASC NULLS LAST, sale_amount ASC NULLS LAST, region ASC NULLS LAST) AS rn
    FROM sale_batches) WHERE rn = 1) WHERE sale_id IS NOT NULL AND (region IS NULL OR length(region) <= 20)) v
    WHERE NOT EXISTS (SELECT 1 FROM fact_sales f WHERE f.sale_id = v.sale_id)) WHERE rn2 = 1)
