-- uses: kpi_monthly_company
-- Loss and collection panel of the default company (DuckDB reference).
SELECT month, region_type, energy_injected_mwh, total_loss_pct, technical_loss_pct,
       non_technical_loss_pct, revenue_billed_egp_m, collection_efficiency_pct
FROM kpi_monthly_company WHERE company_name = 'Ashcombe Vale Power' ORDER BY month, region_type
