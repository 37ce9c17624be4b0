-- uses: kpi_monthly_company
-- Company-months needing attention (DuckDB reference).
SELECT company_name, month, management_flag, saidi_hours_per_customer, total_loss_pct,
       data_quality_score_pct
FROM kpi_monthly_company WHERE management_flag <> 'OK' ORDER BY month, company_name
