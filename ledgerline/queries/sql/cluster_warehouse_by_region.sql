SELECT region, product_id, total_quantity, total_amount, average_sale_amount, aggregation_date FROM warehouse_summary
