-- uses: validate_oms, dim_feeder
-- Outcome of every raw row, found by pairing numbered rows (DuckDB reference).
WITH e AS MATERIALIZED (SELECT month, company, feeder_id, row_number() OVER () AS id FROM energy_balance),
b AS MATERIALIZED (SELECT month, company, feeder_id, row_number() OVER () AS id FROM billing_collection),
m AS MATERIALIZED (SELECT month, company, feeder_id, row_number() OVER () AS id FROM meter_quality),
known AS (SELECT DISTINCT feeder_id, company_name FROM dim_feeder),
results AS MATERIALIZED (
  SELECT e.id AS e_id, b.id AS b_id, m.id AS m_id
  FROM e
  LEFT JOIN b ON e.month = b.month AND e.company = b.company AND e.feeder_id = b.feeder_id
  LEFT JOIN m ON e.month = m.month AND e.company = m.company AND e.feeder_id = m.feeder_id
),
feed_rows AS (
  SELECT 'energy' AS source, e.*, r.times
  FROM e LEFT JOIN (SELECT e_id, count(*) AS times FROM results GROUP BY e_id) r ON e.id = r.e_id
  UNION ALL
  SELECT 'billing', b.*, r.times
  FROM b LEFT JOIN (SELECT b_id, count(*) AS times FROM results GROUP BY b_id) r ON b.id = r.b_id
  UNION ALL
  SELECT 'meter', m.*, r.times
  FROM m LEFT JOIN (SELECT m_id, count(*) AS times FROM results GROUP BY m_id) r ON m.id = r.m_id
),
outcomes AS (
  SELECT f.source, f.month, f.company AS company_name, f.times,
         CASE WHEN f.times IS NULL THEN 'no_energy_row' WHEN k.feeder_id IS NULL THEN 'no_feeder'
              WHEN f.times > 1 THEN 'counted_repeatedly' ELSE 'counted' END AS outcome
  FROM feed_rows f LEFT JOIN known k ON f.feeder_id = k.feeder_id AND f.company = k.company_name
  UNION ALL
  SELECT 'oms', o.month, o.company_name, 1,
         CASE WHEN o.validation_flag <> 'valid' THEN 'invalid' WHEN k.feeder_id IS NULL THEN 'no_feeder'
              ELSE 'counted' END
  FROM validate_oms o LEFT JOIN known k ON o.feeder_id = k.feeder_id AND o.company_name = k.company_name
)
SELECT source, month, company_name, outcome, CAST(count(*) AS BIGINT) AS row_count,
       CAST(sum(CASE WHEN outcome LIKE 'counted%' THEN times ELSE 0 END) AS BIGINT) AS times_counted
FROM outcomes
GROUP BY ALL
