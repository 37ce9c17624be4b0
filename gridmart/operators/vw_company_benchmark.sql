-- uses: company_benchmark
-- Benchmark view (DuckDB reference).
SELECT overall_rank, company_name, region_type, saidi_ytd, saifi_avg, total_loss_pct_avg,
       non_technical_loss_pct_avg, collection_efficiency_pct_avg, data_quality_score_pct_avg,
       benchmark_score
FROM company_benchmark
