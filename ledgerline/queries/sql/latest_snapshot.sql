SELECT DISTINCT region, product_id, total_quantity, total_amount, average_sale_amount, aggregation_date
FROM summary_history
WHERE aggregation_date = (SELECT MAX(aggregation_date) FROM summary_history)
