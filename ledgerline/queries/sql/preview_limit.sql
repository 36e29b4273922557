SELECT region, product_id, total_quantity, total_amount, average_sale_amount, aggregation_date,
       CAST(ROW_NUMBER() OVER (ORDER BY aggregation_date, region NULLS FIRST, product_id, total_quantity NULLS FIRST,
                                        total_amount NULLS FIRST, average_sale_amount NULLS FIRST) AS INTEGER) AS position
FROM summary_history
ORDER BY position LIMIT 100
