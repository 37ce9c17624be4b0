-- uses: fact_monthly_outages
-- SAIDI, SAIFI, CAIDI per outage fact row (DuckDB reference).
SELECT month, company_name, region_type, saidi AS saidi_hours_per_customer,
       saifi AS saifi_interruptions_per_customer,
       CASE WHEN saifi > 0 THEN saidi / saifi * 60 END AS caidi_minutes_per_interruption
FROM (
  SELECT *, customer_minutes_interrupted / nullif(total_customers, 0) / 60 AS saidi,
         interrupted_customers / nullif(total_customers, 0) AS saifi
  FROM fact_monthly_outages
)
