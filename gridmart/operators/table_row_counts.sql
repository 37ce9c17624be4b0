-- uses: dim_company, dim_feeder, kpi_monthly_company, company_benchmark
-- Row counts of the main mart tables (DuckDB reference).
SELECT 'companies' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_company
UNION ALL SELECT 'feeders', count(*) FROM dim_feeder
UNION ALL SELECT 'scada_raw', count(*) FROM scada_events
UNION ALL SELECT 'oms_raw', count(*) FROM oms_reports
UNION ALL SELECT 'monthly_kpis', count(*) FROM kpi_monthly_company
UNION ALL SELECT 'benchmark', count(*) FROM company_benchmark
