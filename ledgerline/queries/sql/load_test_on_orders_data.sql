WITH s AS (SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY sale_id ORDER BY sale_date ASC NULLS LAST, customer_id ASC NULLS LAST, product_id ASC NULLS LAST, quantity ASC NULLS LAST, sale_amount ASC NULLS LAST, region ASC NULLS LAST) AS rn FROM (SELECT CAST(l_orderkey * 8 + l_linenumber AS BIGINT) AS sale_id, CAST(o_custkey AS INT) AS customer_id,
         CAST(l_partkey AS INT) AS product_id, CAST(l_quantity AS INT) AS quantity, CAST(o_orderdate AS DATE) AS sale_date,
         CAST(l_extendedprice AS DOUBLE) AS sale_amount, CAST(r_name AS VARCHAR) AS region
  FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey
  JOIN nation ON c_nationkey = n_nationkey JOIN region ON n_regionkey = r_regionkey)) WHERE rn = 1),
st AS (SELECT sale_id FROM s WHERE sale_id % 3 <> 0),
inc AS (SELECT sale_id FROM s WHERE sale_id % 2 = 0)
SELECT (SELECT COUNT(*) FROM st) AS stored_rows, (SELECT COUNT(*) FROM inc) AS incoming_rows,
       (SELECT COUNT(*) FROM inc WHERE sale_id NOT IN (SELECT sale_id FROM st)) AS inserted_rows,
       (SELECT COUNT(*) FROM st) + (SELECT COUNT(*) FROM inc WHERE sale_id NOT IN (SELECT sale_id FROM st)) AS fact_rows
