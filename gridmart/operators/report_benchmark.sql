-- uses: vw_company_benchmark
-- League table by overall rank (DuckDB reference).
SELECT * FROM vw_company_benchmark ORDER BY overall_rank, company_name, region_type
