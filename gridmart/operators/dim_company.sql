-- Company dimension numbered by name (DuckDB reference).
SELECT CAST(row_number() OVER (ORDER BY company_name, region_type) AS BIGINT) AS company_id,
       company_name, region_type
FROM (SELECT DISTINCT company AS company_name, region_type FROM feeder_master)
