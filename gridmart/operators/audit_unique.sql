-- uses: dim_company, dim_feeder, validate_scada, validate_oms, fact_monthly_outages, fact_monthly_commercial, kpi_monthly_company, company_benchmark
-- Repeated primary keys and company names in the mart tables (DuckDB reference).
SELECT 'dim_company' AS table_name, 'primary_key' AS check_name, CAST(company_id AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS violation_count
FROM dim_company WHERE company_id IS NOT NULL GROUP BY company_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_company' AS table_name, 'unique_company_name' AS check_name, CAST(company_name AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS violation_count
FROM dim_company WHERE company_name IS NOT NULL GROUP BY company_name HAVING count(*) > 1
UNION ALL
SELECT 'dim_feeder' AS table_name, 'primary_key' AS check_name, CAST(feeder_id AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS violation_count
FROM dim_feeder WHERE feeder_id IS NOT NULL GROUP BY feeder_id HAVING count(*) > 1
UNION ALL
SELECT 'customer_master_sample' AS table_name, 'primary_key' AS check_name, CAST(customer_id AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS violation_count
FROM (SELECT * RENAME (company AS company_name) FROM customer_master) WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'scada_events_raw' AS table_name, 'primary_key' AS check_name, CAST(scada_event_id AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS violation_count
FROM (SELECT * RENAME (company AS company_name) FROM scada_events) WHERE scada_event_id IS NOT NULL GROUP BY scada_event_id HAVING count(*) > 1
UNION ALL
SELECT 'oms_outage_reports_raw' AS table_name, 'primary_key' AS check_name, CAST(oms_report_id AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS violation_count
FROM (SELECT * RENAME (company AS company_name) FROM oms_reports) WHERE oms_report_id IS NOT NULL GROUP BY oms_report_id HAVING count(*) > 1
UNION ALL
SELECT 'monthly_energy_balance_raw' AS table_name, 'primary_key' AS check_name, CAST(month AS VARCHAR) || '|' || CAST(feeder_id AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS violation_count
FROM (SELECT * RENAME (company AS company_name) FROM energy_balance) WHERE month IS NOT NULL AND feeder_id IS NOT NULL GROUP BY month, feeder_id HAVING count(*) > 1
UNION ALL
SELECT 'billing_collection_raw' AS table_name, 'primary_key' AS check_name, CAST(month AS VARCHAR) || '|' || CAST(feeder_id AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS violation_count
FROM (SELECT * RENAME (company AS company_name) FROM billing_collection) WHERE month IS NOT NULL AND feeder_id IS NOT NULL GROUP BY month, feeder_id HAVING count(*) > 1
UNION ALL
SELECT 'meter_reading_quality_raw' AS table_name, 'primary_key' AS check_name, CAST(month AS VARCHAR) || '|' || CAST(feeder_id AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS violation_count
FROM (SELECT * RENAME (company AS company_name) FROM meter_quality) WHERE month IS NOT NULL AND feeder_id IS NOT NULL GROUP BY month, feeder_id HAVING count(*) > 1
UNION ALL
SELECT 'scada_events_validated' AS table_name, 'primary_key' AS check_name, CAST(scada_event_id AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS violation_count
FROM validate_scada WHERE scada_event_id IS NOT NULL GROUP BY scada_event_id HAVING count(*) > 1
UNION ALL
SELECT 'oms_reports_validated' AS table_name, 'primary_key' AS check_name, CAST(oms_report_id AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS violation_count
FROM validate_oms WHERE oms_report_id IS NOT NULL GROUP BY oms_report_id HAVING count(*) > 1
UNION ALL
SELECT 'fact_monthly_outages' AS table_name, 'primary_key' AS check_name, CAST(month AS VARCHAR) || '|' || CAST(company_name AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS violation_count
FROM fact_monthly_outages WHERE month IS NOT NULL AND company_name IS NOT NULL GROUP BY month, company_name HAVING count(*) > 1
UNION ALL
SELECT 'fact_monthly_commercial' AS table_name, 'primary_key' AS check_name, CAST(month AS VARCHAR) || '|' || CAST(company_name AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS violation_count
FROM fact_monthly_commercial WHERE month IS NOT NULL AND company_name IS NOT NULL GROUP BY month, company_name HAVING count(*) > 1
UNION ALL
SELECT 'kpi_monthly_company' AS table_name, 'primary_key' AS check_name, CAST(month AS VARCHAR) || '|' || CAST(company_name AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS violation_count
FROM kpi_monthly_company WHERE month IS NOT NULL AND company_name IS NOT NULL GROUP BY month, company_name HAVING count(*) > 1
UNION ALL
SELECT 'benchmark_distribution_companies' AS table_name, 'primary_key' AS check_name, CAST(company_name AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS violation_count
FROM company_benchmark WHERE company_name IS NOT NULL GROUP BY company_name HAVING count(*) > 1
