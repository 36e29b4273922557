WITH d AS (SELECT DISTINCT aggregation_date, region, product_id, total_quantity, total_amount, average_sale_amount FROM summary_history),
n AS (SELECT aggregation_date, COUNT(*) AS c FROM d GROUP BY 1),
m AS (SELECT a.aggregation_date AS s, b.aggregation_date AS t, COUNT(*) AS k
      FROM d a JOIN d b ON b.aggregation_date < a.aggregation_date
       AND a.region IS NOT DISTINCT FROM b.region AND a.product_id IS NOT DISTINCT FROM b.product_id
       AND a.total_quantity IS NOT DISTINCT FROM b.total_quantity
       AND a.total_amount IS NOT DISTINCT FROM b.total_amount
       AND a.average_sale_amount IS NOT DISTINCT FROM b.average_sale_amount
      GROUP BY 1, 2),
rep AS (SELECT m.s AS aggregation_date, MIN(m.t) AS same_as, ANY_VALUE(ns.c) AS "rows"
        FROM m JOIN n ns ON ns.aggregation_date = m.s JOIN n nt ON nt.aggregation_date = m.t
        WHERE m.k = ns.c AND m.k = nt.c GROUP BY m.s)
SELECT DISTINCT region, product_id, total_quantity, total_amount, average_sale_amount, aggregation_date
FROM summary_history WHERE aggregation_date NOT IN (SELECT aggregation_date FROM rep)
