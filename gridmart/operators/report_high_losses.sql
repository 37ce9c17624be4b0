-- uses: kpi_monthly_company
-- Company-months with total loss above 18 percent (DuckDB reference).
SELECT month, company_name, total_loss_pct, non_technical_loss_pct, management_flag
FROM kpi_monthly_company WHERE total_loss_pct > 18
ORDER BY total_loss_pct DESC, company_name, month
