SELECT region, product_id, total_quantity, total_amount, average_sale_amount, aggregation_date, COUNT(*) AS copies
FROM warehouse_summary WHERE aggregation_date = (SELECT MAX(aggregation_date) FROM warehouse_summary)
GROUP BY ALL
