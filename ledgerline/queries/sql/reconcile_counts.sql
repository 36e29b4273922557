WITH h AS (SELECT date_trunc('second', aggregation_date) AS aggregation_date, COUNT(*) AS n FROM summary_history GROUP BY 1),
w AS (SELECT aggregation_date, COUNT(*) AS n FROM warehouse_summary GROUP BY 1)
SELECT COALESCE(h.aggregation_date, w.aggregation_date) AS aggregation_date,
       COALESCE(h.n, 0) AS history_rows, COALESCE(w.n, 0) AS warehouse_rows,
       CASE WHEN COALESCE(h.n, 0) > 0 THEN CAST(COALESCE(w.n, 0) AS DOUBLE) / h.n END AS copies
FROM h FULL OUTER JOIN w ON h.aggregation_date = w.aggregation_date
