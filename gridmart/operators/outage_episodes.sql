-- uses: validate_scada
WITH trips AS (
  SELECT DISTINCT scada_event_id, feeder_id, event_start, event_end FROM validate_scada
  WHERE validation_flag = 'valid' AND event_end > event_start),
ordered AS (
  SELECT *, max(event_end) OVER (PARTITION BY feeder_id ORDER BY event_start, event_end, scada_event_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ended FROM trips),
numbered AS (
  SELECT *, count(CASE WHEN ended IS NULL OR event_start > ended + INTERVAL 60 MINUTE THEN 1 END)
              OVER (PARTITION BY feeder_id ORDER BY event_start, event_end, scada_event_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode FROM ordered)
SELECT feeder_id, min(event_start) AS episode_start, max(event_end) AS episode_end, count(*) AS trips,
       sum(greatest(0, epoch_us(event_end) - epoch_us(greatest(event_start, coalesce(ended, event_start))))) / 60e6
         AS minutes_interrupted
FROM numbered GROUP BY feeder_id, episode
