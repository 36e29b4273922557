SELECT 'fact_sales' AS table_name, TRUE AS existed, (SELECT COUNT(*) FROM fact_sales) AS "rows"
UNION ALL SELECT 'summary_history', TRUE, (SELECT COUNT(*) FROM summary_history)
UNION ALL SELECT 'warehouse_summary', TRUE, (SELECT COUNT(*) FROM warehouse_summary)
