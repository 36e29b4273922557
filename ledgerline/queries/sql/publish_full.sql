SELECT COALESCE(region, '') AS region, product_id,
       COALESCE(total_quantity, 0) AS total_quantity,
       COALESCE(total_amount, 0) AS total_amount,
       COALESCE(average_sale_amount, 0) AS average_sale_amount,
       date_trunc('second', aggregation_date) AS aggregation_date FROM summary_history
