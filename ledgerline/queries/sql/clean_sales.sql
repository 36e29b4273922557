SELECT sale_id, customer_id, product_id, quantity, strftime(sale_date, '%Y-%m-%d') AS sale_date,
       sale_amount, region, batch_id
FROM (SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY batch_id, sale_id ORDER BY sale_date ASC NULLS LAST, customer_id ASC NULLS LAST, product_id ASC NULLS LAST, quantity ASC NULLS LAST, sale_amount ASC NULLS LAST, region ASC NULLS LAST) AS rn
    FROM sale_batches) WHERE rn = 1)
