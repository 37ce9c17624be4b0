-- uses: company_benchmark
-- Companies by year-to-date SAIDI, worst first (DuckDB reference).
SELECT company_name, region_type, saidi_ytd, total_loss_pct_avg, data_quality_score_pct_avg
FROM company_benchmark ORDER BY saidi_ytd DESC, company_name
