WITH d AS (SELECT DISTINCT * FROM summary_history),
l AS (SELECT *,
        LAG(aggregation_date) OVER w AS prev_t,
        LAG(total_quantity) OVER w AS prev_q,
        LAG(total_amount) OVER w AS prev_a
      FROM d WINDOW w AS (PARTITION BY region, product_id ORDER BY aggregation_date))
SELECT aggregation_date, region, product_id, prev_t AS previous_aggregation_date,
       CASE WHEN prev_t IS NULL THEN total_quantity ELSE total_quantity - prev_q END AS delta_quantity,
       ROUND(CASE WHEN prev_t IS NULL THEN total_amount ELSE total_amount - prev_a END, 2) AS delta_amount
FROM l
