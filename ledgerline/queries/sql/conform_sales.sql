SELECT sale_id, customer_id, product_id, quantity, sale_date, sale_amount, region FROM (SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY sale_id ORDER BY sale_date ASC NULLS LAST, customer_id ASC NULLS LAST, product_id ASC NULLS LAST, quantity ASC NULLS LAST, sale_amount ASC NULLS LAST, region ASC NULLS LAST) AS rn
    FROM sale_batches WHERE batch_id = 7) WHERE rn = 1)
