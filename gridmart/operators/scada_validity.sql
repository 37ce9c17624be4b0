-- uses: validate_scada
-- SCADA validity per month and company (DuckDB reference).
SELECT month, company_name,
       CAST(count(scada_event_id) AS BIGINT) AS scada_records,
       CAST(count(*) FILTER (WHERE validation_flag = 'valid') AS BIGINT) AS valid_scada_records,
       (count(*) FILTER (WHERE validation_flag = 'valid')) * 100.0 / nullif(count(scada_event_id), 0)
         AS scada_validity_pct
FROM validate_scada
WHERE month IS NOT NULL
GROUP BY month, company_name
