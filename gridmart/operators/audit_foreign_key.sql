-- uses: dim_company, dim_feeder, validate_scada, validate_oms
-- Rows naming a feeder or company missing from the dimensions (DuckDB reference).
SELECT 'customer_master_sample' AS table_name, 'feeder_id' AS check_name, feeder_id AS key, CAST(count(*) AS BIGINT) AS violation_count
FROM (SELECT * RENAME (company AS company_name) FROM customer_master) WHERE feeder_id IS NOT NULL AND feeder_id NOT IN (SELECT feeder_id FROM dim_feeder WHERE feeder_id IS NOT NULL) GROUP BY feeder_id
UNION ALL
SELECT 'scada_events_raw' AS table_name, 'feeder_id' AS check_name, feeder_id AS key, CAST(count(*) AS BIGINT) AS violation_count
FROM (SELECT * RENAME (company AS company_name) FROM scada_events) WHERE feeder_id IS NOT NULL AND feeder_id NOT IN (SELECT feeder_id FROM dim_feeder WHERE feeder_id IS NOT NULL) GROUP BY feeder_id
UNION ALL
SELECT 'oms_outage_reports_raw' AS table_name, 'feeder_id' AS check_name, feeder_id AS key, CAST(count(*) AS BIGINT) AS violation_count
FROM (SELECT * RENAME (company AS company_name) FROM oms_reports) WHERE feeder_id IS NOT NULL AND feeder_id NOT IN (SELECT feeder_id FROM dim_feeder WHERE feeder_id IS NOT NULL) GROUP BY feeder_id
UNION ALL
SELECT 'monthly_energy_balance_raw' AS table_name, 'feeder_id' AS check_name, feeder_id AS key, CAST(count(*) AS BIGINT) AS violation_count
FROM (SELECT * RENAME (company AS company_name) FROM energy_balance) WHERE feeder_id IS NOT NULL AND feeder_id NOT IN (SELECT feeder_id FROM dim_feeder WHERE feeder_id IS NOT NULL) GROUP BY feeder_id
UNION ALL
SELECT 'billing_collection_raw' AS table_name, 'feeder_id' AS check_name, feeder_id AS key, CAST(count(*) AS BIGINT) AS violation_count
FROM (SELECT * RENAME (company AS company_name) FROM billing_collection) WHERE feeder_id IS NOT NULL AND feeder_id NOT IN (SELECT feeder_id FROM dim_feeder WHERE feeder_id IS NOT NULL) GROUP BY feeder_id
UNION ALL
SELECT 'meter_reading_quality_raw' AS table_name, 'feeder_id' AS check_name, feeder_id AS key, CAST(count(*) AS BIGINT) AS violation_count
FROM (SELECT * RENAME (company AS company_name) FROM meter_quality) WHERE feeder_id IS NOT NULL AND feeder_id NOT IN (SELECT feeder_id FROM dim_feeder WHERE feeder_id IS NOT NULL) GROUP BY feeder_id
UNION ALL
SELECT 'scada_events_validated' AS table_name, 'feeder_id' AS check_name, feeder_id AS key, CAST(count(*) AS BIGINT) AS violation_count
FROM validate_scada WHERE feeder_id IS NOT NULL AND feeder_id NOT IN (SELECT feeder_id FROM dim_feeder WHERE feeder_id IS NOT NULL) GROUP BY feeder_id
UNION ALL
SELECT 'oms_reports_validated' AS table_name, 'feeder_id' AS check_name, feeder_id AS key, CAST(count(*) AS BIGINT) AS violation_count
FROM validate_oms WHERE feeder_id IS NOT NULL AND feeder_id NOT IN (SELECT feeder_id FROM dim_feeder WHERE feeder_id IS NOT NULL) GROUP BY feeder_id
UNION ALL
SELECT 'dim_feeder', 'company_name', company_name, CAST(count(*) AS BIGINT)
FROM dim_feeder WHERE company_name IS NOT NULL AND company_name NOT IN (SELECT company_name FROM dim_company WHERE company_name IS NOT NULL) GROUP BY company_name
