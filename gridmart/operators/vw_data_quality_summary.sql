-- uses: kpi_monthly_company
-- Data-quality summary per company (DuckDB reference).
SELECT company_name, avg(scada_validity_pct) AS avg_scada_validity_pct,
       avg(oms_validity_pct) AS avg_oms_validity_pct,
       avg(meter_read_completeness_pct) AS avg_meter_read_completeness_pct,
       avg(billing_error_rate_pct) AS avg_billing_error_rate_pct,
       avg(data_quality_score_pct) AS avg_data_quality_score_pct
FROM kpi_monthly_company GROUP BY company_name
