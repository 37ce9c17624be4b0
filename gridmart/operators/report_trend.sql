-- uses: kpi_monthly_company
-- Monthly SAIDI and loss of the default company in long form (DuckDB reference).
SELECT month, 'saidi_hours_per_customer' AS variable, saidi_hours_per_customer AS value
FROM kpi_monthly_company WHERE company_name = 'Ashcombe Vale Power'
UNION ALL
SELECT month, 'total_loss_pct', total_loss_pct
FROM kpi_monthly_company WHERE company_name = 'Ashcombe Vale Power'
