-- Exact repeats, changed re-sends and multiply reported events (DuckDB reference).
WITH s_rows AS (SELECT scada_event_id AS id, count(*) AS n_rows FROM scada_events GROUP BY 1),
s_dist AS (SELECT scada_event_id AS id, count(*) AS n_distinct
           FROM (SELECT DISTINCT * FROM scada_events) GROUP BY 1),
s AS (SELECT a.id, n_rows, n_distinct FROM s_rows a JOIN s_dist b ON a.id IS NOT DISTINCT FROM b.id),
o_rows AS (SELECT oms_report_id AS id, count(*) AS n_rows FROM oms_reports GROUP BY 1),
o_dist AS (SELECT oms_report_id AS id, count(*) AS n_distinct
           FROM (SELECT DISTINCT * FROM oms_reports) GROUP BY 1),
o AS (SELECT a.id, n_rows, n_distinct FROM o_rows a JOIN o_dist b ON a.id IS NOT DISTINCT FROM b.id)
SELECT 'SCADA' AS source, 'repeated_row' AS kind, id AS event_key,
       CAST(n_rows - n_distinct AS BIGINT) AS count FROM s WHERE n_rows > n_distinct
UNION ALL SELECT 'SCADA', 'changed_resend', id, CAST(n_distinct AS BIGINT) FROM s
  WHERE id IS NOT NULL AND n_distinct > 1
UNION ALL SELECT 'OMS', 'repeated_row', id, CAST(n_rows - n_distinct AS BIGINT) FROM o
  WHERE n_rows > n_distinct
UNION ALL SELECT 'OMS', 'changed_resend', id, CAST(n_distinct AS BIGINT) FROM o
  WHERE id IS NOT NULL AND n_distinct > 1
UNION ALL SELECT 'OMS', 'multi_report', linked_scada_event_id, CAST(count(DISTINCT oms_report_id) AS BIGINT)
  FROM oms_reports WHERE linked_scada_event_id IS NOT NULL AND linked_scada_event_id <> ''
  GROUP BY linked_scada_event_id HAVING count(DISTINCT oms_report_id) > 1
