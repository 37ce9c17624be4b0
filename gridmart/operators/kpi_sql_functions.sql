-- uses: feeder_monthly_outages
WITH energy AS (
  SELECT month, feeder_id, company AS company_name, sum(energy_injected_mwh) AS injected, sum(energy_billed_mwh) AS billed,
         sum(estimated_technical_loss_mwh) AS technical
  FROM energy_balance GROUP BY ALL),
rates AS (
  SELECT o.month, o.feeder_id, o.company_name, customer_minutes_interrupted / nullif(connected_customers, 0) / 60 AS saidi,
         interrupted_customers / nullif(connected_customers, 0) AS saifi,
         (injected - billed) / nullif(injected, 0) * 100 AS total, technical / nullif(injected, 0) * 100 AS technical
  FROM feeder_monthly_outages o LEFT JOIN energy USING (month, feeder_id, company_name))
SELECT month, feeder_id, company_name, saidi AS saidi_hours_per_customer, saifi AS saifi_interruptions_per_customer,
       CASE WHEN saifi > 0 THEN saidi / saifi * 60 END AS caidi_minutes_per_interruption, total AS total_loss_pct,
       technical AS technical_loss_pct, total - technical AS non_technical_loss_pct,
       CASE WHEN saidi > 1.2 THEN 'Reliability concern' WHEN total > 18 THEN 'High losses' ELSE 'OK' END AS management_flag
FROM rates
