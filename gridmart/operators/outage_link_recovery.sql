-- uses: validate_oms, validate_scada
WITH reports AS (
  SELECT DISTINCT oms_report_id, feeder_id, outage_date, reported_duration_min FROM validate_oms
  WHERE linked_scada_event_id IS NULL OR trim(linked_scada_event_id) = ''),
events AS (
  SELECT *, CAST(event_start AS DATE) AS first_day,
         CASE WHEN event_end >= event_start THEN CAST(event_end AS DATE) ELSE CAST(event_start AS DATE) END AS last_day
  FROM validate_scada WHERE scada_event_id IS NOT NULL AND event_start IS NOT NULL),
pairs AS (
  SELECT r.*, e.scada_event_id, e.event_start, abs(e.duration_min - r.reported_duration_min) AS gap
  FROM reports r LEFT JOIN events e ON e.feeder_id = r.feeder_id AND r.outage_date BETWEEN e.first_day AND e.last_day),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY oms_report_id ORDER BY gap NULLS LAST, event_start, scada_event_id) AS place
  FROM pairs),
counted AS (SELECT oms_report_id, count(DISTINCT scada_event_id) AS candidate_events FROM pairs GROUP BY oms_report_id)
SELECT oms_report_id, feeder_id, outage_date, candidate_events, scada_event_id, gap AS duration_gap_min
FROM ranked JOIN counted USING (oms_report_id) WHERE place = 1
