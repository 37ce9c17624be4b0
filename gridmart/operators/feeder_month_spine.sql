-- uses: dim_feeder
-- Every feeder and month of 2025 (DuckDB reference).
SELECT feeder_id, strftime(g.m, '%Y-%m') AS month, company_name, region_type
FROM dim_feeder CROSS JOIN generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH) AS g(m)
