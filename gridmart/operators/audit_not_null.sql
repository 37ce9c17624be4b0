-- uses: dim_company, dim_feeder, validate_scada, validate_oms, fact_monthly_outages, fact_monthly_commercial, kpi_monthly_company
-- NULLs in required mart columns (DuckDB reference).
SELECT 'dim_company' AS table_name, 'not_null' AS check_name, 'company_name' AS key, CAST(count(*) AS BIGINT) AS violation_count FROM dim_company WHERE company_name IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'dim_company' AS table_name, 'not_null' AS check_name, 'region_type' AS key, CAST(count(*) AS BIGINT) AS violation_count FROM dim_company WHERE region_type IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'dim_feeder' AS table_name, 'not_null' AS check_name, 'company_name' AS key, CAST(count(*) AS BIGINT) AS violation_count FROM dim_feeder WHERE company_name IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'dim_feeder' AS table_name, 'not_null' AS check_name, 'region_type' AS key, CAST(count(*) AS BIGINT) AS violation_count FROM dim_feeder WHERE region_type IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'dim_feeder' AS table_name, 'not_null' AS check_name, 'voltage_level' AS key, CAST(count(*) AS BIGINT) AS violation_count FROM dim_feeder WHERE voltage_level IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'dim_feeder' AS table_name, 'not_null' AS check_name, 'connected_customers' AS key, CAST(count(*) AS BIGINT) AS violation_count FROM dim_feeder WHERE connected_customers IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'customer_master_sample' AS table_name, 'not_null' AS check_name, 'company_name' AS key, CAST(count(*) AS BIGINT) AS violation_count FROM (SELECT * RENAME (company AS company_name) FROM customer_master) WHERE company_name IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'customer_master_sample' AS table_name, 'not_null' AS check_name, 'feeder_id' AS key, CAST(count(*) AS BIGINT) AS violation_count FROM (SELECT * RENAME (company AS company_name) FROM customer_master) WHERE feeder_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'scada_events_raw' AS table_name, 'not_null' AS check_name, 'company_name' AS key, CAST(count(*) AS BIGINT) AS violation_count FROM (SELECT * RENAME (company AS company_name) FROM scada_events) WHERE company_name IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'scada_events_raw' AS table_name, 'not_null' AS check_name, 'feeder_id' AS key, CAST(count(*) AS BIGINT) AS violation_count FROM (SELECT * RENAME (company AS company_name) FROM scada_events) WHERE feeder_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'oms_outage_reports_raw' AS table_name, 'not_null' AS check_name, 'company_name' AS key, CAST(count(*) AS BIGINT) AS violation_count FROM (SELECT * RENAME (company AS company_name) FROM oms_reports) WHERE company_name IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'oms_outage_reports_raw' AS table_name, 'not_null' AS check_name, 'feeder_id' AS key, CAST(count(*) AS BIGINT) AS violation_count FROM (SELECT * RENAME (company AS company_name) FROM oms_reports) WHERE feeder_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'monthly_energy_balance_raw' AS table_name, 'not_null' AS check_name, 'company_name' AS key, CAST(count(*) AS BIGINT) AS violation_count FROM (SELECT * RENAME (company AS company_name) FROM energy_balance) WHERE company_name IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'monthly_energy_balance_raw' AS table_name, 'not_null' AS check_name, 'feeder_id' AS key, CAST(count(*) AS BIGINT) AS violation_count FROM (SELECT * RENAME (company AS company_name) FROM energy_balance) WHERE feeder_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'monthly_energy_balance_raw' AS table_name, 'not_null' AS check_name, 'month' AS key, CAST(count(*) AS BIGINT) AS violation_count FROM (SELECT * RENAME (company AS company_name) FROM energy_balance) WHERE month IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'billing_collection_raw' AS table_name, 'not_null' AS check_name, 'company_name' AS key, CAST(count(*) AS BIGINT) AS violation_count FROM (SELECT * RENAME (company AS company_name) FROM billing_collection) WHERE company_name IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'billing_collection_raw' AS table_name, 'not_null' AS check_name, 'feeder_id' AS key, CAST(count(*) AS BIGINT) AS violation_count FROM (SELECT * RENAME (company AS company_name) FROM billing_collection) WHERE feeder_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'billing_collection_raw' AS table_name, 'not_null' AS check_name, 'month' AS key, CAST(count(*) AS BIGINT) AS violation_count FROM (SELECT * RENAME (company AS company_name) FROM billing_collection) WHERE month IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'meter_reading_quality_raw' AS table_name, 'not_null' AS check_name, 'company_name' AS key, CAST(count(*) AS BIGINT) AS violation_count FROM (SELECT * RENAME (company AS company_name) FROM meter_quality) WHERE company_name IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'meter_reading_quality_raw' AS table_name, 'not_null' AS check_name, 'feeder_id' AS key, CAST(count(*) AS BIGINT) AS violation_count FROM (SELECT * RENAME (company AS company_name) FROM meter_quality) WHERE feeder_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'meter_reading_quality_raw' AS table_name, 'not_null' AS check_name, 'month' AS key, CAST(count(*) AS BIGINT) AS violation_count FROM (SELECT * RENAME (company AS company_name) FROM meter_quality) WHERE month IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'scada_events_validated' AS table_name, 'not_null' AS check_name, 'company_name' AS key, CAST(count(*) AS BIGINT) AS violation_count FROM validate_scada WHERE company_name IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'scada_events_validated' AS table_name, 'not_null' AS check_name, 'feeder_id' AS key, CAST(count(*) AS BIGINT) AS violation_count FROM validate_scada WHERE feeder_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'oms_reports_validated' AS table_name, 'not_null' AS check_name, 'company_name' AS key, CAST(count(*) AS BIGINT) AS violation_count FROM validate_oms WHERE company_name IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'oms_reports_validated' AS table_name, 'not_null' AS check_name, 'feeder_id' AS key, CAST(count(*) AS BIGINT) AS violation_count FROM validate_oms WHERE feeder_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'fact_monthly_outages' AS table_name, 'not_null' AS check_name, 'company_name' AS key, CAST(count(*) AS BIGINT) AS violation_count FROM fact_monthly_outages WHERE company_name IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'fact_monthly_outages' AS table_name, 'not_null' AS check_name, 'month' AS key, CAST(count(*) AS BIGINT) AS violation_count FROM fact_monthly_outages WHERE month IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'fact_monthly_commercial' AS table_name, 'not_null' AS check_name, 'company_name' AS key, CAST(count(*) AS BIGINT) AS violation_count FROM fact_monthly_commercial WHERE company_name IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'fact_monthly_commercial' AS table_name, 'not_null' AS check_name, 'month' AS key, CAST(count(*) AS BIGINT) AS violation_count FROM fact_monthly_commercial WHERE month IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'kpi_monthly_company' AS table_name, 'not_null' AS check_name, 'company_name' AS key, CAST(count(*) AS BIGINT) AS violation_count FROM kpi_monthly_company WHERE company_name IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'kpi_monthly_company' AS table_name, 'not_null' AS check_name, 'month' AS key, CAST(count(*) AS BIGINT) AS violation_count FROM kpi_monthly_company WHERE month IS NULL HAVING count(*) > 0
