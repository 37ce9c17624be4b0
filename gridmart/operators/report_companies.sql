-- uses: kpi_monthly_company
-- Companies present in the mart (DuckDB reference).
SELECT DISTINCT company_name, region_type FROM kpi_monthly_company ORDER BY company_name, region_type
