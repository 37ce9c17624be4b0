-- uses: validate_scada
WITH outages AS (
  SELECT DISTINCT scada_event_id, company_name, feeder_id, event_start, event_end FROM validate_scada
  WHERE validation_flag = 'valid' AND event_end > event_start),
moments AS (SELECT company_name, event_start AS moment, 1 AS step FROM outages
            UNION ALL SELECT company_name, event_end, -1 FROM outages),
levels AS (
  SELECT company_name, moment, sum(sum(step)) OVER (PARTITION BY company_name ORDER BY moment) AS n_open, sum(step) AS change
  FROM moments GROUP BY company_name, moment),
peaks AS (
  SELECT company_name, max(n_open) AS peak_open, arg_min(moment, (-n_open, moment)) AS peak_start FROM levels GROUP BY company_name)
SELECT p.company_name, (SELECT count(*) FROM outages o WHERE o.company_name IS NOT DISTINCT FROM p.company_name) AS outages,
       p.peak_open, p.peak_start, min(l.moment) AS peak_end
FROM peaks p JOIN levels l ON l.company_name IS NOT DISTINCT FROM p.company_name AND l.moment > p.peak_start AND l.change <> 0
GROUP BY p.company_name, p.peak_open, p.peak_start
