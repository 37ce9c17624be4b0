-- uses: validate_oms, dim_feeder
-- Reports whose customer count is implausible for their feeder (DuckDB reference).
SELECT * FROM (
  SELECT o.oms_report_id, o.feeder_id, o.customers_interrupted, d.connected_customers,
         CASE WHEN d.connected_customers IS NULL THEN 'feeder_customers_missing'
              WHEN d.connected_customers < 0 THEN 'feeder_customers_negative'
              WHEN o.customers_interrupted > d.connected_customers THEN 'exceeds_connected' END AS issue
  FROM validate_oms o JOIN dim_feeder d ON o.feeder_id = d.feeder_id
  WHERE o.customers_interrupted IS NOT NULL
) WHERE issue IS NOT NULL
