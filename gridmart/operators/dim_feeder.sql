-- Feeder dimension: distinct feeder master rows (DuckDB reference).
SELECT DISTINCT feeder_id, company AS company_name, region_type, voltage_level, feeder_name,
       connected_customers, line_length_km, transformer_count, technical_loss_factor
FROM feeder_master
