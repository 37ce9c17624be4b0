-- uses: kpi_monthly_company
-- Executive monthly KPI view (DuckDB reference).
SELECT month, company_name, region_type, saidi_hours_per_customer, saifi_interruptions_per_customer,
       caidi_minutes_per_interruption, total_loss_pct, technical_loss_pct, non_technical_loss_pct,
       collection_efficiency_pct, meter_read_completeness_pct, data_quality_score_pct, management_flag
FROM kpi_monthly_company
