-- uses: feeder_month_spine
-- Spine feeder-months a feed misses or repeats (DuckDB reference).
WITH f AS (
  SELECT 'energy' AS feed, feeder_id, month FROM energy_balance
  UNION ALL SELECT 'billing', feeder_id, month FROM billing_collection
  UNION ALL SELECT 'meter', feeder_id, month FROM meter_quality
), s AS (
  SELECT v.feed, feeder_id, month FROM feeder_month_spine
  CROSS JOIN (VALUES ('energy'), ('billing'), ('meter')) AS v(feed)
)
SELECT s.feed, s.feeder_id, s.month,
       CASE WHEN count(f.feed) = 0 THEN 'missing' ELSE 'repeated' END AS issue,
       CAST(count(f.feed) AS BIGINT) AS row_count
FROM s LEFT JOIN f ON s.feed = f.feed AND s.feeder_id = f.feeder_id AND s.month = f.month
GROUP BY s.feed, s.feeder_id, s.month
HAVING count(f.feed) <> 1
