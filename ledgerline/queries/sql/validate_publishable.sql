SELECT *, 'null_region' AS rule FROM summary_history WHERE region IS NULL
UNION ALL SELECT *, 'null_total_quantity' FROM summary_history WHERE total_quantity IS NULL
UNION ALL SELECT *, 'null_total_amount' FROM summary_history WHERE total_amount IS NULL
UNION ALL SELECT *, 'null_average_sale_amount' FROM summary_history WHERE average_sale_amount IS NULL
