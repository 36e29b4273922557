WITH v AS (SELECT DISTINCT batch_id, sale_id, customer_id, product_id, quantity, sale_date, sale_amount, region
           FROM sale_batches WHERE sale_id IS NOT NULL),
c AS (SELECT batch_id, sale_id, COUNT(*) AS versions FROM v GROUP BY 1, 2 HAVING COUNT(*) >= 2)
SELECT c.batch_id, c.sale_id, c.versions,
       (SELECT COUNT(*) FROM sale_batches b WHERE b.batch_id = c.batch_id AND b.sale_id = c.sale_id) AS "rows"
FROM c
