-- Billing and meter rows labelled with their first failing rule (DuckDB reference).
SELECT 'billing' AS feed, month, company AS company_name, feeder_id,
  CASE WHEN NOT coalesce(regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])'), false) THEN 'malformed_month'
       WHEN revenue_billed_egp_m IS NULL OR revenue_collected_egp_m IS NULL
            OR billing_records_count IS NULL OR billing_error_count IS NULL THEN 'missing_value'
       WHEN revenue_billed_egp_m < 0 OR revenue_collected_egp_m < 0
            OR billing_records_count < 0 OR billing_error_count < 0 THEN 'negative_value'
       WHEN revenue_collected_egp_m > revenue_billed_egp_m
            OR billing_error_count > billing_records_count THEN 'ratio_above_100'
       ELSE 'valid' END AS validation_flag
FROM billing_collection
UNION ALL
SELECT 'meter', month, company, feeder_id,
  CASE WHEN NOT coalesce(regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])'), false) THEN 'malformed_month'
       WHEN expected_meter_reads IS NULL OR actual_meter_reads IS NULL
            OR estimated_reads IS NULL OR manual_corrections IS NULL THEN 'missing_value'
       WHEN expected_meter_reads < 0 OR actual_meter_reads < 0
            OR estimated_reads < 0 OR manual_corrections < 0 THEN 'negative_value'
       WHEN actual_meter_reads > expected_meter_reads THEN 'ratio_above_100'
       ELSE 'valid' END
FROM meter_quality
