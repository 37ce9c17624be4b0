-- Parsed and labelled SCADA events (DuckDB reference).
SELECT scada_event_id, source_system, company AS company_name, feeder_id,
       ts_start AS event_start, ts_end AS event_end, dur AS duration_min, cause, breaker_status,
       voltage_before_kv, voltage_after_kv, received_at,
       CASE WHEN ts_end IS NULL THEN 'missing_end_time'
            WHEN dur > 1440 THEN 'duration_above_24h'
            WHEN dur <= 0 THEN 'negative_or_zero_duration'
            WHEN dur IS NULL THEN 'missing_duration'
            WHEN ts_start IS NULL THEN 'missing_start_time'
            ELSE 'valid' END AS validation_flag,
       strftime(ts_start, '%Y-%m') AS month
FROM (
  SELECT *,
    CASE WHEN regexp_full_match(trim(event_start), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
         THEN TRY_CAST(replace(trim(event_start), 'T', ' ') AS TIMESTAMP) END AS ts_start,
    CASE WHEN regexp_full_match(trim(event_end), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
         THEN TRY_CAST(replace(trim(event_end), 'T', ' ') AS TIMESTAMP) END AS ts_end,
    CASE WHEN regexp_full_match(trim(duration_min), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
         THEN TRY_CAST(trim(duration_min) AS DOUBLE) END AS dur
  FROM scada_events
)
