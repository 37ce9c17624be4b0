-- uses: dim_feeder
-- Monthly commercial fact by literal row pairing of the three feeds (DuckDB reference).
SELECT e.month, e.company AS company_name, d.region_type,
       coalesce(sum(e.energy_injected_mwh), 0.0) AS energy_injected_mwh,
       coalesce(sum(e.energy_billed_mwh), 0.0) AS energy_billed_mwh,
       coalesce(sum(e.estimated_technical_loss_mwh), 0.0) AS estimated_technical_loss_mwh,
       coalesce(sum(b.revenue_billed_egp_m), 0.0) AS revenue_billed_egp_m,
       coalesce(sum(b.revenue_collected_egp_m), 0.0) AS revenue_collected_egp_m,
       CAST(coalesce(sum(m.expected_meter_reads), 0) AS BIGINT) AS expected_meter_reads,
       CAST(coalesce(sum(m.actual_meter_reads), 0) AS BIGINT) AS actual_meter_reads,
       CAST(coalesce(sum(m.estimated_reads), 0) AS BIGINT) AS estimated_reads,
       CAST(coalesce(sum(m.manual_corrections), 0) AS BIGINT) AS manual_corrections,
       CAST(coalesce(sum(b.billing_records_count), 0) AS BIGINT) AS billing_records_count,
       CAST(coalesce(sum(b.billing_error_count), 0) AS BIGINT) AS billing_error_count,
       CAST(coalesce(sum(d.connected_customers), 0) AS BIGINT) AS total_customers
FROM energy_balance e
LEFT JOIN billing_collection b
  ON e.month = b.month AND e.company = b.company AND e.feeder_id = b.feeder_id
LEFT JOIN meter_quality m
  ON e.month = m.month AND e.company = m.company AND e.feeder_id = m.feeder_id
JOIN dim_feeder d ON e.feeder_id = d.feeder_id AND e.company = d.company_name
WHERE d.region_type IS NOT NULL
GROUP BY e.month, e.company, d.region_type
