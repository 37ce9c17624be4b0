-- uses: validate_scada, validate_oms
-- Rows arriving after their event month closed (DuckDB reference).
SELECT source, month, company_name, CAST(count(*) AS BIGINT) AS rows_total,
       CAST(count(*) FILTER (WHERE received_at >= month_close) AS BIGINT) AS rows_late,
       max(received_at) AS latest_arrival
FROM (
  SELECT 'SCADA' AS source, month, company_name, received_at,
         date_trunc('month', event_start) + INTERVAL 1 MONTH AS month_close
  FROM validate_scada WHERE month IS NOT NULL
  UNION ALL
  SELECT 'OMS', month, company_name, received_at,
         CAST(date_trunc('month', outage_date) AS TIMESTAMP) + INTERVAL 1 MONTH
  FROM validate_oms WHERE month IS NOT NULL
)
GROUP BY source, month, company_name
