WITH a AS (SELECT DISTINCT * FROM run_tasks),
ss AS (SELECT batch_id, stage, COUNT(*) AS tries FROM a GROUP BY 1, 2),
pend AS (SELECT w.batch_id, MIN(st.pos) AS pos FROM (SELECT DISTINCT batch_id FROM a) w CROSS JOIN (VALUES (1, 'create'), (2, 'generate'), (3, 'clean'), (4, 'load'), (5, 'aggregate'), (6, 'publish')) st(pos, stage)
         WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.batch_id = w.batch_id AND a.stage = st.stage AND a.state = 'success')
         GROUP BY 1)
SELECT a.batch_id, COUNT(started_at) AS attempts, COUNT(*) FILTER (WHERE state = 'failed') AS failed,
       (SELECT COUNT(*) FROM ss WHERE ss.batch_id = a.batch_id AND ss.tries > 1) AS retried_stages,
       MIN(started_at) AS first_start, MAX(ended_at) AS last_end,
       COALESCE((SELECT st.stage FROM pend JOIN (VALUES (1, 'create'), (2, 'generate'), (3, 'clean'), (4, 'load'), (5, 'aggregate'), (6, 'publish')) st(pos, stage) ON st.pos = pend.pos WHERE pend.batch_id = a.batch_id), 'success') AS outcome
FROM a GROUP BY a.batch_id
