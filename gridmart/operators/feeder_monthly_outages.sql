-- uses: validate_oms, dim_feeder
-- Valid matched reports per feeder and month (DuckDB reference).
SELECT o.month, o.feeder_id, o.company_name, d.connected_customers,
       CAST(count(o.oms_report_id) AS BIGINT) AS outage_events,
       CAST(coalesce(sum(o.customers_interrupted), 0) AS BIGINT) AS interrupted_customers,
       coalesce(sum(o.customers_interrupted * o.reported_duration_min), 0.0) AS customer_minutes_interrupted,
       coalesce(sum(o.customers_interrupted * o.reported_duration_min), 0.0)
         / nullif(d.connected_customers, 0) / 60.0 AS feeder_saidi_hours
FROM validate_oms o
JOIN dim_feeder d ON o.feeder_id = d.feeder_id AND o.company_name = d.company_name
WHERE o.validation_flag = 'valid'
GROUP BY o.month, o.feeder_id, o.company_name, d.connected_customers
