-- uses: kpi_monthly_company
-- Headline cards per company, rounded half to even (DuckDB reference).
SELECT company_name,
       round_even(coalesce(sum(saidi_hours_per_customer), 0.0), 2) AS saidi_ytd,
       round_even(avg(saifi_interruptions_per_customer), 3) AS saifi_avg,
       round_even(avg(total_loss_pct), 2) AS total_loss_pct_avg
FROM kpi_monthly_company GROUP BY company_name
