WITH a AS (SELECT DISTINCT * FROM run_tasks),
pend AS (SELECT w.batch_id, MIN(st.pos) AS pos FROM (SELECT DISTINCT batch_id FROM a) w CROSS JOIN (VALUES (1, 'create'), (2, 'generate'), (3, 'clean'), (4, 'load'), (5, 'aggregate'), (6, 'publish')) st(pos, stage)
         WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.batch_id = w.batch_id AND a.stage = st.stage AND a.state = 'success')
         GROUP BY 1),
r AS (SELECT pend.batch_id, st.stage AS restart_stage FROM pend JOIN (VALUES (1, 'create'), (2, 'generate'), (3, 'clean'), (4, 'load'), (5, 'aggregate'), (6, 'publish')) st(pos, stage) ON st.pos = pend.pos)
SELECT r.batch_id, r.restart_stage,
       (SELECT arg_max(a.state, a.attempt) FROM a WHERE a.batch_id = r.batch_id AND a.stage = r.restart_stage) AS last_attempt_state
FROM r
UNION ALL
SELECT DISTINCT batch_id, 'create', CAST(NULL AS VARCHAR) FROM sale_batches
WHERE batch_id NOT IN (SELECT batch_id FROM run_tasks)
