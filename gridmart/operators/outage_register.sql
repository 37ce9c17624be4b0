-- uses: validate_oms, validate_scada, dim_feeder
-- One row per outage, with ranked reports and events (DuckDB reference).
WITH counted AS (
  SELECT o.*, row_number() OVER (PARTITION BY o.oms_report_id ORDER BY o.received_at) AS copy,
         CASE WHEN length(o.linked_scada_event_id) > 0 THEN o.linked_scada_event_id END AS link
  FROM validate_oms o
  WHERE o.validation_flag = 'valid' AND EXISTS (
    SELECT 1 FROM dim_feeder d
    WHERE d.feeder_id = o.feeder_id AND d.company_name = o.company_name AND d.region_type IS NOT NULL)
),
events AS (
  SELECT scada_event_id, duration_min FROM validate_scada WHERE validation_flag = 'valid'
  QUALIFY row_number() OVER (PARTITION BY scada_event_id ORDER BY received_at DESC, duration_min DESC) = 1
),
outages AS (
  SELECT min(oms_report_id) AS oms_report_id, link, feeder_id, min(company_name) AS company_name,
         min(outage_date) AS outage_date, count(*) AS report_count, max(customers_interrupted) AS customers,
         CAST(bool_or(coalesce(planned_flag = 1, false)) AS BIGINT) AS planned_flag,
         CAST(sum(coalesce(complaints_count, 0)) AS BIGINT) AS complaints_count,
         max(reported_duration_min) AS reported
  FROM counted WHERE copy = 1
  GROUP BY feeder_id, link, CASE WHEN link IS NULL THEN oms_report_id END
)
SELECT o.oms_report_id, o.link AS linked_scada_event_id, o.feeder_id, o.company_name, o.outage_date,
       CAST(o.report_count AS BIGINT) AS report_count, o.customers AS customers_interrupted, o.planned_flag,
       o.complaints_count, coalesce(e.duration_min, o.reported) AS duration_min,
       CASE WHEN e.duration_min IS NULL THEN 'OMS' ELSE 'SCADA' END AS duration_source,
       o.customers * coalesce(e.duration_min, o.reported) AS customer_minutes_interrupted
FROM outages o LEFT JOIN events e ON o.link = e.scada_event_id
