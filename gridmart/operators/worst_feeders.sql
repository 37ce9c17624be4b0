-- uses: feeder_monthly_outages
-- Top five feeders by feeder SAIDI per company and month (DuckDB reference).
SELECT month, company_name, feeder_rank, feeder_id, feeder_saidi_hours, outage_events,
       customer_minutes_interrupted, connected_customers
FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY company_name, month
                                    ORDER BY feeder_saidi_hours DESC NULLS LAST, feeder_id) AS BIGINT)
              AS feeder_rank
  FROM feeder_monthly_outages
) WHERE feeder_rank <= 5
