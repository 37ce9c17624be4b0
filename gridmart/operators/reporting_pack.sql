-- uses: company_benchmark, kpi_monthly_company
-- Cover page of the reporting pack (DuckDB reference).
SELECT b.company_name, b.region_type, b.overall_rank, b.saidi_ytd, b.total_loss_pct_avg, b.data_quality_score_pct_avg,
       count(DISTINCT k.month) AS months_reported,
       count(DISTINCT k.month) FILTER (k.management_flag = 'Data quality risk') AS data_quality_risk_months,
       count(DISTINCT k.month) FILTER (k.management_flag = 'Reliability concern') AS reliability_concern_months,
       count(DISTINCT k.month) FILTER (k.management_flag = 'High losses') AS high_loss_months
FROM company_benchmark b
LEFT JOIN kpi_monthly_company k ON b.company_name = k.company_name AND b.region_type = k.region_type
GROUP BY ALL
