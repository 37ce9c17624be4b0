-- uses: dim_feeder
-- Customers and feeders per company and region (DuckDB reference).
SELECT company_name, region_type,
       CAST(coalesce(sum(connected_customers), 0) AS BIGINT) AS total_customers,
       CAST(count(*) AS BIGINT) AS feeder_count
FROM dim_feeder
WHERE company_name IS NOT NULL AND region_type IS NOT NULL
GROUP BY company_name, region_type
