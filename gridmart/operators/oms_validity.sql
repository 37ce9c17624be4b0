-- uses: validate_oms
-- OMS validity per month and company (DuckDB reference).
SELECT month, company_name,
       CAST(count(oms_report_id) AS BIGINT) AS oms_records,
       CAST(count(*) FILTER (WHERE validation_flag = 'valid') AS BIGINT) AS valid_oms_records,
       (count(*) FILTER (WHERE validation_flag = 'valid')) * 100.0 / nullif(count(oms_report_id), 0)
         AS oms_validity_pct
FROM validate_oms
WHERE month IS NOT NULL
GROUP BY month, company_name
