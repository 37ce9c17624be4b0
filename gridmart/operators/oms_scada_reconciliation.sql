-- uses: validate_scada, validate_oms
-- OMS reports reconciled with SCADA events per month and company (DuckDB reference).
WITH se AS (
  SELECT month, company_name, count(DISTINCT scada_event_id) AS scada_events,
         count(DISTINCT CASE WHEN scada_event_id IN (
           SELECT linked_scada_event_id FROM oms_reports WHERE linked_scada_event_id IS NOT NULL)
           THEN scada_event_id END) AS reported_events
  FROM validate_scada WHERE month IS NOT NULL GROUP BY month, company_name
), orp AS (
  SELECT month, company_name, count(DISTINCT oms_report_id) AS oms_reports,
         count(DISTINCT CASE WHEN coalesce(linked_scada_event_id, '') <> '' AND linked_scada_event_id IN (
           SELECT scada_event_id FROM scada_events WHERE scada_event_id IS NOT NULL)
           THEN oms_report_id END) AS linked_known,
         count(DISTINCT CASE WHEN coalesce(linked_scada_event_id, '') <> '' AND linked_scada_event_id NOT IN (
           SELECT scada_event_id FROM scada_events WHERE scada_event_id IS NOT NULL)
           THEN oms_report_id END) AS linked_unknown,
         count(DISTINCT CASE WHEN coalesce(linked_scada_event_id, '') = '' THEN oms_report_id END) AS unlinked
  FROM validate_oms WHERE month IS NOT NULL GROUP BY month, company_name
)
SELECT coalesce(se.month, orp.month) AS month, coalesce(se.company_name, orp.company_name) AS company_name,
       CAST(coalesce(scada_events, 0) AS BIGINT) AS scada_events,
       CAST(coalesce(reported_events, 0) AS BIGINT) AS reported_events,
       CAST(coalesce(oms_reports, 0) AS BIGINT) AS oms_reports,
       CAST(coalesce(linked_known, 0) AS BIGINT) AS linked_known,
       CAST(coalesce(linked_unknown, 0) AS BIGINT) AS linked_unknown,
       CAST(coalesce(unlinked, 0) AS BIGINT) AS unlinked
FROM se FULL JOIN orp ON se.month = orp.month AND se.company_name = orp.company_name
