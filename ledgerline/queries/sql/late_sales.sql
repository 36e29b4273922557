WITH a AS (SELECT batch_id, sale_date, date_diff('day', sale_date, CAST(scheduled_at AS DATE)) AS age FROM sale_batches)
SELECT batch_id,
       COUNT(*) FILTER (WHERE age BETWEEN 0 AND 365) AS on_time,
       COUNT(*) FILTER (WHERE age > 365) AS late,
       COUNT(*) FILTER (WHERE age < 0) AS future,
       COUNT(*) FILTER (WHERE sale_date IS NULL) AS no_date,
       CAST(MAX(age) AS INTEGER) AS max_age_days
FROM a GROUP BY batch_id
