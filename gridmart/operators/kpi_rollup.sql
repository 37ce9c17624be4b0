-- uses: fact_monthly_outages, fact_monthly_commercial, customer_base
WITH facts AS (
  SELECT month, company_name, region_type, interrupted_customers, customer_minutes_interrupted,
         NULL AS injected, NULL AS billed, NULL AS technical, NULL AS due, NULL AS paid FROM fact_monthly_outages
  UNION ALL
  SELECT month, company_name, region_type, NULL, NULL, energy_injected_mwh, energy_billed_mwh,
         estimated_technical_loss_mwh, revenue_billed_egp_m, revenue_collected_egp_m FROM fact_monthly_commercial),
dated AS (
  SELECT *, regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])') AS is_month FROM facts),
periods AS (
  SELECT 'month' AS period_type, month AS period, * FROM dated WHERE is_month
  UNION ALL SELECT 'quarter', month[1:4] || '-Q' || CAST((CAST(month[6:7] AS INT) + 2) // 3 AS VARCHAR), * FROM dated WHERE is_month
  UNION ALL SELECT 'all', 'all', * FROM dated),
areas AS (
  SELECT 'company' AS area_type, company_name AS area, * FROM periods
  UNION ALL SELECT 'region', region_type, * FROM periods
  UNION ALL SELECT 'all', 'all', * FROM periods),
customers AS (
  SELECT 'company' AS area_type, company_name AS area, sum(total_customers) AS n FROM customer_base GROUP BY company_name
  UNION ALL SELECT 'region', region_type, sum(total_customers) FROM customer_base GROUP BY region_type
  UNION ALL SELECT 'all', 'all', sum(total_customers) FROM customer_base),
sums AS (
  SELECT period_type, period, area_type, area, sum(interrupted_customers) AS cut, sum(customer_minutes_interrupted) AS minutes,
         sum(injected) AS injected, sum(billed) AS billed, sum(technical) AS technical, sum(due) AS due, sum(paid) AS paid
  FROM areas GROUP BY ALL)
SELECT period_type, period, area_type, area, n AS total_customers, cut AS interrupted_customers,
       minutes AS customer_minutes_interrupted, injected AS energy_injected_mwh,
       minutes / nullif(n, 0) / 60 AS saidi_hours_per_customer, cut / nullif(n, 0) AS saifi_interruptions_per_customer,
       CASE WHEN cut / nullif(n, 0) > 0 THEN minutes / cut END AS caidi_minutes_per_interruption,
       (injected - billed) / nullif(injected, 0) * 100 AS total_loss_pct,
       (injected - billed - technical) / nullif(injected, 0) * 100 AS non_technical_loss_pct,
       paid / nullif(due, 0) * 100 AS collection_efficiency_pct
FROM sums LEFT JOIN customers USING (area_type, area)
