-- Parsed and labelled OMS reports (DuckDB reference).
SELECT oms_report_id, linked_scada_event_id, source_system, company AS company_name, feeder_id,
       d AS outage_date, CAST(trunc(cust) AS BIGINT) AS customers_interrupted,
       dur AS reported_duration_min, planned_flag, complaints_count, received_at,
       CASE WHEN dur > 1440 THEN 'duration_above_24h'
            WHEN dur IS NULL OR dur <= 0 THEN 'invalid_duration'
            WHEN cust IS NULL OR cust < 0 THEN 'invalid_customer_count'
            WHEN d IS NULL THEN 'missing_outage_date'
            ELSE 'valid' END AS validation_flag,
       strftime(d, '%Y-%m') AS month
FROM (
  SELECT *,
    CASE WHEN regexp_full_match(trim(outage_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(trim(outage_date) AS DATE) END AS d,
    CASE WHEN regexp_full_match(trim(customers_interrupted), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
         THEN TRY_CAST(trim(customers_interrupted) AS DOUBLE) END AS cust,
    CASE WHEN regexp_full_match(trim(reported_duration_min), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
         THEN TRY_CAST(trim(reported_duration_min) AS DOUBLE) END AS dur
  FROM oms_reports
)
