-- uses: vw_data_quality_summary
-- Data-quality summary, worst first (DuckDB reference).
SELECT * FROM vw_data_quality_summary ORDER BY avg_data_quality_score_pct NULLS FIRST, company_name
