SELECT region, product_id, total_quantity, total_amount, average_sale_amount, aggregation_date, COUNT(*) AS copies
FROM warehouse_summary GROUP BY ALL
