"""Every job of the mart as a function of ``(spark, data_dir)``.

``data_dir`` is the folder holding the raw feeds as ``<feed>.parquet``.
Each function returns a lazy DataFrame; jobs that write tables (builds,
exports, streams) do their writing when called and return what they wrote,
read back. Parameters with defaults are the report parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridmart.operators import (accounting, checks, forecast, formulas, register, reliability, reports, rollup, shifts,
                                timelines)
from gridmart.plans import  refresh, regulator, reporting, versions
from gridmart.plans.mart import KpiMart
from gridmart.session import fresh_dir
from gridmart.sources.tables import RawFeeds


def _mart(spark: SparkSession, data_dir: str) -> KpiMart:
    return KpiMart.load(spark, data_dir)


# ------------------------------------------------------------ dimensions
def dim_feeder(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mart(spark, data_dir).dim_feeder


def dim_company(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mart(spark, data_dir).dim_company


def customer_base(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mart(spark, data_dir).customer_base


# ------------------------------------------------------------ validation
def validate_scada(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mart(spark, data_dir).scada_validated


def validate_oms(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mart(spark, data_dir).oms_validated


def scada_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mart(spark, data_dir).scada_validity


def oms_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mart(spark, data_dir).oms_validity


# ------------------------------------------------------------ facts and KPIs
def fact_monthly_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mart(spark, data_dir).fact_monthly_outages


def fact_monthly_commercial(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mart(spark, data_dir).fact_monthly_commercial


def feeder_monthly_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mart(spark, data_dir).feeder_monthly_outages


def reliability_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mart(spark, data_dir).reliability_indices


def kpi_monthly_company(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mart(spark, data_dir).kpi_monthly_company


def company_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mart(spark, data_dir).company_benchmark


# ------------------------------------------------------------ views
def vw_company_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.vw_company_monthly_kpis(_mart(spark, data_dir).kpi_monthly_company)


def vw_company_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.vw_company_benchmark(_mart(spark, data_dir).company_benchmark)


def vw_data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.vw_data_quality_summary(_mart(spark, data_dir).kpi_monthly_company)


# ------------------------------------------------------------ reports
def report_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_companies(_mart(spark, data_dir).kpi_monthly_company)


def report_company_kpis(spark: SparkSession, data_dir: str,
                        company: str = reports.DEFAULT_COMPANY) -> DataFrame:
    return reports.report_company_kpis(_mart(spark, data_dir).kpi_monthly_company, company)


def report_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_benchmark(_mart(spark, data_dir).company_benchmark)


def report_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_data_quality(_mart(spark, data_dir).kpi_monthly_company)


def report_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_flags(_mart(spark, data_dir).kpi_monthly_company)


def report_worst_saidi(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_worst_saidi(_mart(spark, data_dir).company_benchmark)


def report_high_losses(spark: SparkSession, data_dir: str,
                       threshold: float = reports.DEFAULT_LOSS_THRESHOLD) -> DataFrame:
    return reports.report_high_losses(_mart(spark, data_dir).kpi_monthly_company, threshold)


def report_lineage(spark: SparkSession, data_dir: str, company: str = reports.DEFAULT_COMPANY,
                   month: str = reports.DEFAULT_MONTH) -> DataFrame:
    m = _mart(spark, data_dir)
    return reports.report_lineage(m.kpi_monthly_company, m.fact_monthly_outages,
                                  m.fact_monthly_commercial, company, month)


def report_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_headline(_mart(spark, data_dir).kpi_monthly_company)


def report_trend(spark: SparkSession, data_dir: str,
                 company: str = reports.DEFAULT_COMPANY) -> DataFrame:
    return reports.report_trend(_mart(spark, data_dir).kpi_monthly_company, company)


def report_losses_collection(spark: SparkSession, data_dir: str,
                             company: str = reports.DEFAULT_COMPANY) -> DataFrame:
    return reports.report_losses_collection(_mart(spark, data_dir).kpi_monthly_company, company)


# ------------------------------------------------------------ data checks
def duplicate_event_check(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _mart(spark, data_dir)
    return checks.duplicate_event_check(m.raw.scada_events, m.raw.oms_reports)


def customer_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _mart(spark, data_dir)
    return checks.customer_count_check(m.oms_validated, m.feeder_lookup)


def energy_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.energy_balance_check(_mart(spark, data_dir).raw.energy_balance)


def commercial_feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _mart(spark, data_dir)
    return checks.commercial_feed_validation(m.raw.billing_collection, m.raw.meter_quality)


def oms_scada_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _mart(spark, data_dir)
    return checks.oms_scada_reconciliation(m.raw.scada_events, m.raw.oms_reports,
                                           m.scada_validated, m.oms_validated)


def late_arrivals_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _mart(spark, data_dir)
    return checks.late_arrivals_by_month(m.scada_validated, m.oms_validated)


def validation_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _mart(spark, data_dir)
    return checks.validation_flag_counts(m.scada_validated, m.oms_validated)


def feeder_month_spine(spark: SparkSession, data_dir: str, start_month: str = "2025-01",
                       end_month: str = "2025-12") -> DataFrame:
    return checks.feeder_month_spine(_mart(spark, data_dir).feeder_lookup, start_month, end_month)


def monthly_feed_gaps(spark: SparkSession, data_dir: str, start_month: str = "2025-01",
                      end_month: str = "2025-12") -> DataFrame:
    m = _mart(spark, data_dir)
    return checks.monthly_feed_gaps(m.feeder_lookup, m.raw.energy_balance, m.raw.billing_collection,
                                    m.raw.meter_quality, start_month, end_month)


def sample_scada_events(spark: SparkSession, data_dir: str, fraction: float = 0.72,
                        seed: int = 7) -> DataFrame:
    return checks.sample_by_id(_mart(spark, data_dir).raw.scada_events, "scada_event_id",
                               fraction, seed)


def mart_refresh(spark: SparkSession, data_dir: str, mart_root: str | None = None) -> DataFrame:
    """Audit and publish the fourteen-table mart as one version; row counts when published."""
    return refresh.mart_refresh(spark, data_dir, mart_root or fresh_dir(spark, "mart"))


def worst_feeders(spark: SparkSession, data_dir: str, top_n: int = 5) -> DataFrame:
    """Per company and month, the feeders with the highest feeder-level SAIDI."""
    return reports.worst_feeders(_mart(spark, data_dir).feeder_monthly_outages, top_n)


def cause_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outages and customer minutes by the SCADA cause behind them."""
    m = _mart(spark, data_dir)
    return reliability.cause_breakdown(m.oms_validated, m.raw.scada_events, m.feeder_lookup, m.customer_base)


def feeder_reliability_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feeder ranked within its company by SAIDI and by outage count."""
    m = _mart(spark, data_dir)
    return reliability.feeder_reliability_ranking(m.feeder_monthly_outages, m.feeder_lookup)


def major_event_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily SAIDI of each company, with the days that count as major events."""
    m = _mart(spark, data_dir)
    return reliability.major_event_days(m.oms_validated, m.feeder_lookup, m.customer_base)


def feeder_loss_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Losses, collection and smart-meter share of each feeder."""
    m = _mart(spark, data_dir)
    return reliability.feeder_loss_profile(m.raw.energy_balance, m.raw.billing_collection,
                                           m.raw.customer_master, m.feeder_lookup)


def outage_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per outage, whatever number of reports and SCADA records it left."""
    m = _mart(spark, data_dir)
    return register.outage_register(m.oms_validated, m.scada_validated, m.feeder_lookup)


def mart_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw outage, energy, billing and meter rows by what became of them in the monthly facts."""
    m = _mart(spark, data_dir)
    return accounting.mart_row_accounting(m.oms_validated, m.raw.energy_balance, m.raw.billing_collection,
                                          m.raw.meter_quality, m.feeder_lookup)


# ------------------------------------------------------------ events on the time line
def outage_link_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likely SCADA event behind each report that came without a link."""
    m = _mart(spark, data_dir)
    return timelines.outage_link_recovery(m.oms_validated, m.scada_validated)


def concurrent_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most outages that each company had open at the same time, and when."""
    return timelines.concurrent_outages(_mart(spark, data_dir).scada_validated)


def outage_episodes(spark: SparkSession, data_dir: str, gap_minutes: int = 60) -> DataFrame:
    """Trips of a feeder that overlap or follow closely, merged into episodes."""
    return timelines.outage_episodes(_mart(spark, data_dir).scada_validated, gap_minutes)


# ------------------------------------------------------------ periods and trends
def kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs by month, quarter and overall, for each company, region type and the whole country."""
    m = _mart(spark, data_dir)
    return rollup.kpi_rollup(m.fact_monthly_outages, m.fact_monthly_commercial, m.customer_base)


def restoration_time_quantiles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store a summary of outage durations for each company and month, and answer all periods from the summaries."""
    m, path = _mart(spark, data_dir), f"{out_dir or fresh_dir(spark, 'restoration_times')}/duration_summaries"
    summaries = rollup.duration_summaries(m.oms_validated, m.feeder_lookup)
    summaries.write.parquet(path)
    return rollup.restoration_time_quantiles(spark.read.schema(summaries.schema).parquet(path))


def loss_change_points(spark: SparkSession, data_dir: str, penalty: float = 5.0) -> DataFrame:
    """Months in which a feeder's losses shifted for good."""
    m = _mart(spark, data_dir)
    return shifts.loss_change_points(m.raw.energy_balance, m.feeder_lookup, penalty)


def feeder_outage_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected outages of each feeder in the last quarter, beside those that came."""
    m = _mart(spark, data_dir)
    return forecast.feeder_outage_forecast(m.feeder_monthly_outages, m.feeder_lookup)


def regulatory_return(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The annual reliability return per company, stored with the outages and event days behind it."""
    return regulator.regulatory_return(spark, _mart(spark, data_dir), out_dir or fresh_dir(spark, "regulatory_return"))


# ------------------------------------------------------------ versions of the mart
def mart_incremental_refresh(spark: SparkSession, data_dir: str, cutoff: str = "2026-01-01 00:00:00",
                             root: str | None = None) -> DataFrame:
    """Publish the mart as of ``cutoff``, refresh the months that later arrivals touch, and return the new version."""
    published = versions.MartVersions(spark, root or fresh_dir(spark, "mart_versions"))
    versions.publish_before_and_after(published, RawFeeds.load(spark, data_dir), cutoff)
    return published.read()


def mart_version_diff(spark: SparkSession, data_dir: str, first_cutoff: str = "2025-07-01 00:00:00",
                      second_cutoff: str = "2026-01-01 00:00:00", root: str | None = None) -> DataFrame:
    """What changed in the mart from what was received before the first cutoff to the second."""
    published = versions.MartVersions(spark, root or fresh_dir(spark, "mart_versions"))
    earlier, later = sorted([first_cutoff, second_cutoff])
    versions.publish_before_and_after(published, RawFeeds.load(spark, data_dir), earlier, later)
    newest = published.current()
    return published.diff(*((newest - 1, newest) if first_cutoff <= second_cutoff else (newest, newest - 1)))


# ------------------------------------------------------------ SQL over the views
COMPANY_KPIS_SQL = (
    "SELECT * FROM vw_company_monthly_kpis WHERE company_name = ? ORDER BY month, region_type"
)


def sql_query(spark: SparkSession, data_dir: str, sql: str = COMPANY_KPIS_SQL,
              args: list | None = None) -> DataFrame:
    """Register the three reporting views over the mart and run parameterised SQL on them.

    The default is the dashboard's per-company KPI query with the company as
    its positional parameter.
    """
    m = _mart(spark, data_dir)
    reports.register_views(m.kpi_monthly_company, m.company_benchmark)
    return reports.sql_query(spark, sql, [reports.DEFAULT_COMPANY] if args is None else args)


def kpi_sql_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make the KPI formulas callable from SQL, and apply them to each feeder and month."""
    m = _mart(spark, data_dir)
    return formulas.feeder_kpis(m.feeder_monthly_outages, m.raw.energy_balance)
