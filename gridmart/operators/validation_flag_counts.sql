-- uses: validate_scada, validate_oms
-- Validated rows per source, month, company and flag (DuckDB reference).
SELECT 'SCADA' AS source, month, company_name, validation_flag, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(scada_event_id) AS BIGINT) AS rows_with_id
FROM validate_scada GROUP BY month, company_name, validation_flag
UNION ALL
SELECT 'OMS', month, company_name, validation_flag, CAST(count(*) AS BIGINT),
       CAST(count(oms_report_id) AS BIGINT)
FROM validate_oms GROUP BY month, company_name, validation_flag
