-- uses: kpi_monthly_company
-- Company league table; a tie-averaged rank is the count of strictly better
-- values plus the mean position within the tie (DuckDB reference).
WITH r AS (
  SELECT company_name, region_type,
         coalesce(sum(saidi_hours_per_customer), 0.0) AS saidi_ytd,
         avg(saifi_interruptions_per_customer) AS saifi_avg,
         avg(caidi_minutes_per_interruption) AS caidi_avg,
         avg(total_loss_pct) AS total_loss_pct_avg,
         avg(non_technical_loss_pct) AS non_technical_loss_pct_avg,
         avg(collection_efficiency_pct) AS collection_efficiency_pct_avg,
         avg(meter_read_completeness_pct) AS meter_read_completeness_pct_avg,
         avg(data_quality_score_pct) AS data_quality_score_pct_avg
  FROM kpi_monthly_company GROUP BY company_name, region_type
), ranked AS (
  SELECT r.*,
    CASE WHEN saidi_ytd IS NOT NULL THEN
      (SELECT count(*) FROM r q WHERE q.saidi_ytd < r.saidi_ytd)
      + ((SELECT count(*) FROM r q WHERE q.saidi_ytd = r.saidi_ytd) + 1) / 2.0 END AS saidi_ytd_rank,
    CASE WHEN total_loss_pct_avg IS NOT NULL THEN
      (SELECT count(*) FROM r q WHERE q.total_loss_pct_avg < r.total_loss_pct_avg)
      + ((SELECT count(*) FROM r q WHERE q.total_loss_pct_avg = r.total_loss_pct_avg) + 1) / 2.0 END
      AS total_loss_pct_avg_rank,
    CASE WHEN non_technical_loss_pct_avg IS NOT NULL THEN
      (SELECT count(*) FROM r q WHERE q.non_technical_loss_pct_avg < r.non_technical_loss_pct_avg)
      + ((SELECT count(*) FROM r q WHERE q.non_technical_loss_pct_avg = r.non_technical_loss_pct_avg) + 1) / 2.0 END
      AS non_technical_loss_pct_avg_rank,
    CASE WHEN collection_efficiency_pct_avg IS NOT NULL THEN
      (SELECT count(*) FROM r q WHERE q.collection_efficiency_pct_avg > r.collection_efficiency_pct_avg)
      + ((SELECT count(*) FROM r q WHERE q.collection_efficiency_pct_avg = r.collection_efficiency_pct_avg) + 1) / 2.0 END
      AS collection_efficiency_pct_avg_rank,
    CASE WHEN data_quality_score_pct_avg IS NOT NULL THEN
      (SELECT count(*) FROM r q WHERE q.data_quality_score_pct_avg > r.data_quality_score_pct_avg)
      + ((SELECT count(*) FROM r q WHERE q.data_quality_score_pct_avg = r.data_quality_score_pct_avg) + 1) / 2.0 END
      AS data_quality_score_pct_avg_rank
  FROM r
), scored AS (
  SELECT *,
    (coalesce(saidi_ytd_rank, 0) + coalesce(total_loss_pct_avg_rank, 0) + coalesce(non_technical_loss_pct_avg_rank, 0)
     + coalesce(collection_efficiency_pct_avg_rank, 0) + coalesce(data_quality_score_pct_avg_rank, 0))
    / nullif((saidi_ytd_rank IS NOT NULL)::INT + (total_loss_pct_avg_rank IS NOT NULL)::INT
             + (non_technical_loss_pct_avg_rank IS NOT NULL)::INT
             + (collection_efficiency_pct_avg_rank IS NOT NULL)::INT
             + (data_quality_score_pct_avg_rank IS NOT NULL)::INT, 0) AS benchmark_score
  FROM ranked
)
SELECT company_name, region_type, saidi_ytd, saifi_avg, caidi_avg, total_loss_pct_avg,
       non_technical_loss_pct_avg, collection_efficiency_pct_avg, meter_read_completeness_pct_avg,
       data_quality_score_pct_avg, saidi_ytd_rank, total_loss_pct_avg_rank,
       non_technical_loss_pct_avg_rank, collection_efficiency_pct_avg_rank,
       data_quality_score_pct_avg_rank, benchmark_score,
       CASE WHEN benchmark_score IS NOT NULL THEN CAST(floor(
         (SELECT count(*) FROM scored q WHERE q.benchmark_score < s.benchmark_score)
         + ((SELECT count(*) FROM scored q WHERE q.benchmark_score = s.benchmark_score) + 1) / 2.0) AS BIGINT) END
         AS overall_rank
FROM scored s
