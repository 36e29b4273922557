WITH h AS (SELECT DISTINCT date_trunc('second', aggregation_date) AS aggregation_date,
                          COALESCE(region, '') AS region, product_id FROM summary_history),
w AS (SELECT DISTINCT aggregation_date, region, product_id FROM warehouse_summary)
SELECT h.aggregation_date, COUNT(*) AS history_keys, COUNT(w.product_id) AS published_keys,
       COUNT(*) - COUNT(w.product_id) AS missing_keys
FROM h LEFT JOIN w ON w.aggregation_date = h.aggregation_date AND w.region = h.region AND w.product_id = h.product_id
GROUP BY h.aggregation_date
