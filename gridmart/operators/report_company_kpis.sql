-- uses: vw_company_monthly_kpis
-- Monthly KPI rows of the default company (DuckDB reference).
SELECT * FROM vw_company_monthly_kpis WHERE company_name = 'Ashcombe Vale Power'
ORDER BY month, region_type
