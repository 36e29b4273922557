SELECT sale_id, customer_id, product_id, quantity, strftime(sale_date, '%Y-%m-%d') AS sale_date,
       sale_amount, region, batch_id, scheduled_at FROM sale_batches
