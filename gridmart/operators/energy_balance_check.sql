-- Energy rows failing a balance check (DuckDB reference).
SELECT * FROM (
  SELECT month, company AS company_name, feeder_id, energy_injected_mwh, energy_billed_mwh,
         estimated_technical_loss_mwh,
         CASE WHEN energy_injected_mwh IS NULL OR energy_billed_mwh IS NULL
                   OR estimated_technical_loss_mwh IS NULL THEN 'missing_value'
              WHEN energy_injected_mwh <= 0 THEN 'nonpositive_injected'
              WHEN energy_billed_mwh < 0 OR estimated_technical_loss_mwh < 0 THEN 'negative_value'
              WHEN energy_billed_mwh > energy_injected_mwh THEN 'billed_exceeds_injected'
              WHEN estimated_technical_loss_mwh > energy_injected_mwh - energy_billed_mwh
                THEN 'technical_exceeds_total_loss' END AS issue
  FROM energy_balance
) WHERE issue IS NOT NULL
