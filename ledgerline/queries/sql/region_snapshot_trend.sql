WITH d AS (SELECT DISTINCT * FROM summary_history),
r AS (SELECT aggregation_date, region, COUNT(*) AS "groups",
             CAST(SUM(total_quantity) AS BIGINT) AS total_quantity,
             CAST(SUM(CAST(total_amount AS DECIMAL(38,2))) AS DOUBLE) AS total_amount
      FROM d GROUP BY aggregation_date, region),
l AS (SELECT *, LAG(aggregation_date) OVER w AS prev_t, LAG(total_quantity) OVER w AS prev_q,
             LAG(total_amount) OVER w AS prev_a
      FROM r WINDOW w AS (PARTITION BY region ORDER BY aggregation_date))
SELECT aggregation_date, region, "groups", total_quantity, total_amount,
       CASE WHEN prev_t IS NULL THEN total_quantity ELSE total_quantity - prev_q END AS delta_quantity,
       ROUND(CASE WHEN prev_t IS NULL THEN total_amount ELSE total_amount - prev_a END, 2) AS delta_amount
FROM l
