-- uses: validate_oms, dim_feeder, customer_base
-- Monthly outage fact, joining every valid report row to its feeder (DuckDB reference).
SELECT f.month, f.company_name, f.region_type,
       f.outage_events, f.interrupted_customers, f.customer_minutes_interrupted,
       f.planned_events, f.complaints_count, b.total_customers, b.feeder_count
FROM (
  SELECT o.month, o.company_name, d.region_type,
         CAST(count(o.oms_report_id) AS BIGINT) AS outage_events,
         CAST(coalesce(sum(o.customers_interrupted), 0) AS BIGINT) AS interrupted_customers,
         coalesce(sum(o.customers_interrupted * o.reported_duration_min), 0.0) AS customer_minutes_interrupted,
         CAST(coalesce(sum(o.planned_flag), 0) AS BIGINT) AS planned_events,
         CAST(coalesce(sum(o.complaints_count), 0) AS BIGINT) AS complaints_count
  FROM validate_oms o
  JOIN dim_feeder d ON o.feeder_id = d.feeder_id AND o.company_name = d.company_name
  WHERE o.validation_flag = 'valid' AND d.region_type IS NOT NULL
  GROUP BY o.month, o.company_name, d.region_type
) f
LEFT JOIN customer_base b ON f.company_name = b.company_name AND f.region_type = b.region_type
