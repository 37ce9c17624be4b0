"""Company league table over all loaded months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.functions import average_rank, mean_of_present
from gridmart.schemas import BENCHMARK_DISTRIBUTION_COMPANIES

# Ranked columns and whether a lower value ranks better.
RANKED = (
    ("saidi_ytd", True),
    ("total_loss_pct_avg", True),
    ("non_technical_loss_pct_avg", True),
    ("collection_efficiency_pct_avg", False),
    ("data_quality_score_pct_avg", False),
)


def company_rollup(kpi: DataFrame) -> DataFrame:
    """Per company and region: summed SAIDI and unweighted means of monthly KPIs.

    Means are of monthly ratios, not ratios of sums. SAIDI is summed with
    NULL counting 0, so a company without outages has ``saidi_ytd = 0``.
    """
    return kpi.groupBy("company_name", "region_type").agg(
        F.coalesce(F.sum("saidi_hours_per_customer"), F.lit(0.0)).alias("saidi_ytd"),
        F.avg("saifi_interruptions_per_customer").alias("saifi_avg"),
        F.avg("caidi_minutes_per_interruption").alias("caidi_avg"),
        F.avg("total_loss_pct").alias("total_loss_pct_avg"),
        F.avg("non_technical_loss_pct").alias("non_technical_loss_pct_avg"),
        F.avg("collection_efficiency_pct").alias("collection_efficiency_pct_avg"),
        F.avg("meter_read_completeness_pct").alias("meter_read_completeness_pct_avg"),
        F.avg("data_quality_score_pct").alias("data_quality_score_pct_avg"),
    )


def company_benchmark(kpi: DataFrame) -> DataFrame:
    """League table: five tie-averaged ranks, their mean and an overall rank.

    The rank windows span the whole table without a partition key. That is
    deliberate and bounded: the rollup leaves one row per company, so the
    single window partition holds only as many rows as there are companies.
    """
    rolled = company_rollup(kpi)
    ranked = rolled.withColumns({
        f"{col}_rank": average_rank(col, ascending=asc) for col, asc in RANKED
    })
    scored = ranked.withColumn(
        "benchmark_score", mean_of_present([f"{col}_rank" for col, _ in RANKED])
    )
    final = scored.withColumn(
        "overall_rank", F.floor(average_rank("benchmark_score", ascending=True)).cast("bigint")
    )
    return final.select(
        [F.col(f.name).cast(f.dataType).alias(f.name)
         for f in BENCHMARK_DISTRIBUTION_COMPANIES.fields]
    )
