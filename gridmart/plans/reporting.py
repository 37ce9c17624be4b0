"""Reports from a stored mart: every report for all companies, and a cover page, without the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart.operators import reports
from gridmart.plans.batch import write_tables
from gridmart.plans.refresh import register_published_views
from gridmart.rules import FLAG_DATA_QUALITY, FLAG_HIGH_LOSSES, FLAG_RELIABILITY
from gridmart.schemas import DERIVED_TABLES
from gridmart.sources.storage import VersionedFolder

FLAG_COUNTS = {
    "data_quality_risk_months": FLAG_DATA_QUALITY,
    "reliability_concern_months": FLAG_RELIABILITY,
    "high_loss_months": FLAG_HIGH_LOSSES,
}


def open_stored_mart(spark: SparkSession, mart_dir: str) -> dict[str, DataFrame]:
    """The six tables of a batch build, opened with the three reporting views in a session of their own.

    Their reports are built from company-month rows, so a dashboard never rescans events.
    For a published version use :func:`gridmart.plans.refresh.read_published`.
    """
    session, current = spark.newSession(), VersionedFolder(spark, mart_dir).current_path()
    tables = {name: session.read.schema(schema).parquet(f"{current}/{name}").select(schema.fieldNames())
              for name, schema in DERIVED_TABLES.items()}
    register_published_views(session, tables)
    return tables


def all_reports(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The nine reports for all companies, from the tables of a stored or published mart."""
    kpi, bench = tables["kpi_monthly_company"], tables["benchmark_distribution_companies"]
    return {
        "report_companies": reports.report_companies(kpi),
        "report_benchmark": reports.report_benchmark(bench),
        "report_data_quality": reports.report_data_quality(kpi),
        "report_flags": reports.report_flags(kpi),
        "report_worst_saidi": reports.report_worst_saidi(bench),
        "report_high_losses": reports.report_high_losses(kpi),
        "report_company_kpis": reports.report_company_kpis(kpi, company=None),
        "report_losses_collection": reports.report_losses_collection(kpi, company=None),
        "report_trend": reports.report_trend(kpi, company=None),
    }


def cover_page(kpi: DataFrame, bench: DataFrame) -> DataFrame:
    """Each company's rank and main figures, and in how many months it reported or was flagged."""
    keys = ["company_name", "region_type"]
    months = kpi.groupBy(*keys).agg(
        F.count_distinct("month").alias("months_reported"),
        *(F.count_distinct(F.when(F.col("management_flag") == flag, F.col("month"))).alias(name)
          for name, flag in FLAG_COUNTS.items()))
    ranked = bench.select(*keys, "overall_rank", "saidi_ytd", "total_loss_pct_avg", "data_quality_score_pct_avg")
    counts = ["months_reported", *FLAG_COUNTS]
    return ranked.join(months, keys, "left").select(
        *ranked.columns, *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts))


def reporting_pack(spark: SparkSession, mart_dir: str, out_dir: str) -> DataFrame:
    """Write the nine reports and the cover page as a version of ``out_dir``; return the cover page as stored."""
    tables = open_stored_mart(spark, mart_dir)
    cover = cover_page(tables["kpi_monthly_company"], tables["benchmark_distribution_companies"])
    store = VersionedFolder(spark, out_dir)
    version = store.new_version()
    written = write_tables(spark, {**all_reports(tables), "cover_page": cover}, store.path(version))
    store.commit(version)
    return written["cover_page"]
