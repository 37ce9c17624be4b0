-- uses: fact_monthly_outages, fact_monthly_commercial, scada_validity, oms_validity
-- Monthly KPI mart (DuckDB reference).
SELECT month, company_name, region_type, outage_events, interrupted_customers,
       customer_minutes_interrupted, planned_events, complaints_count, total_customers, feeder_count,
       energy_injected_mwh, energy_billed_mwh, estimated_technical_loss_mwh, revenue_billed_egp_m,
       revenue_collected_egp_m, expected_meter_reads, actual_meter_reads, estimated_reads,
       manual_corrections, billing_records_count, billing_error_count,
       saidi AS saidi_hours_per_customer, saifi AS saifi_interruptions_per_customer,
       CASE WHEN saifi > 0 THEN saidi / saifi * 60 END AS caidi_minutes_per_interruption,
       loss AS total_loss_pct, tech AS technical_loss_pct, loss - tech AS non_technical_loss_pct,
       coll AS collection_efficiency_pct, compl AS meter_read_completeness_pct,
       err AS billing_error_rate_pct, scada_validity_pct, oms_validity_pct, score AS data_quality_score_pct,
       CASE WHEN score < 92 THEN 'Data quality risk'
            WHEN saidi > 1.2 THEN 'Reliability concern'
            WHEN loss > 18 THEN 'High losses'
            ELSE 'OK' END AS management_flag
FROM (
  SELECT *,
    coalesce(scada_validity_pct, 0) * 3e-1 + coalesce(oms_validity_pct, 0) * 3e-1
      + coalesce(compl, 0) * 25e-2 + greatest(100 - coalesce(err, 100), 0) * 15e-2 AS score
  FROM (
    SELECT k.*, s.scada_validity_pct, o.oms_validity_pct,
      customer_minutes_interrupted / nullif(total_customers, 0) / 60 AS saidi,
      interrupted_customers / nullif(total_customers, 0) AS saifi,
      (energy_injected_mwh - energy_billed_mwh) / nullif(energy_injected_mwh, 0) * 100 AS loss,
      estimated_technical_loss_mwh / nullif(energy_injected_mwh, 0) * 100 AS tech,
      revenue_collected_egp_m / nullif(revenue_billed_egp_m, 0) * 100 AS coll,
      actual_meter_reads / nullif(expected_meter_reads, 0) * 100 AS compl,
      billing_error_count / nullif(billing_records_count, 0) * 100 AS err
    FROM (SELECT * FROM fact_monthly_outages
          FULL OUTER JOIN fact_monthly_commercial
          USING (month, company_name, region_type, total_customers)) k
    LEFT JOIN scada_validity s ON k.month = s.month AND k.company_name = s.company_name
    LEFT JOIN oms_validity o ON k.month = o.month AND k.company_name = o.company_name
  )
)
