"""Reporting views and the reports served to the dashboard and the API.

Each report is a small projection, filter or aggregate over the KPI mart or
the company ranking, which have company x month cardinality. Filters on
company and month reach the Parquet scan when the mart is read from a
month-partitioned table (see ``plans.exports.write_partitioned_mart``).
Report sorts end with company and month as tie-breakers so output order
is stable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DEFAULT_COMPANY = "Ashcombe Vale Power"
DEFAULT_MONTH = "2025-03"
DEFAULT_LOSS_THRESHOLD = 18.0

MONTHLY_KPI_VIEW_COLUMNS = (
    "month", "company_name", "region_type", "saidi_hours_per_customer",
    "saifi_interruptions_per_customer", "caidi_minutes_per_interruption", "total_loss_pct",
    "technical_loss_pct", "non_technical_loss_pct", "collection_efficiency_pct",
    "meter_read_completeness_pct", "data_quality_score_pct", "management_flag",
)
BENCHMARK_VIEW_COLUMNS = (
    "overall_rank", "company_name", "region_type", "saidi_ytd", "saifi_avg",
    "total_loss_pct_avg", "non_technical_loss_pct_avg", "collection_efficiency_pct_avg",
    "data_quality_score_pct_avg", "benchmark_score",
)
QUALITY_COLUMNS = (
    "scada_validity_pct", "oms_validity_pct", "meter_read_completeness_pct",
    "billing_error_rate_pct", "data_quality_score_pct",
)


# ------------------------------------------------------------------ views
def vw_company_monthly_kpis(kpi: DataFrame) -> DataFrame:
    """Executive monthly KPI view: one row per mart row."""
    return kpi.select(*MONTHLY_KPI_VIEW_COLUMNS)


def vw_company_benchmark(bench: DataFrame) -> DataFrame:
    """Benchmark view: rank, SAIDI, average KPIs and composite score per company."""
    return bench.select(*BENCHMARK_VIEW_COLUMNS)


def vw_data_quality_summary(kpi: DataFrame) -> DataFrame:
    """Average validity, completeness, error rate and score per company, all months."""
    return kpi.groupBy("company_name").agg(
        *[F.avg(c).alias(f"avg_{c}") for c in QUALITY_COLUMNS]
    )


def register_views(kpi: DataFrame, bench: DataFrame) -> None:
    """Register the three reporting views as session temp views."""
    vw_company_monthly_kpis(kpi).createOrReplaceTempView("vw_company_monthly_kpis")
    vw_company_benchmark(bench).createOrReplaceTempView("vw_company_benchmark")
    vw_data_quality_summary(kpi).createOrReplaceTempView("vw_data_quality_summary")


def sql_query(spark: SparkSession, sql: str, args: list | dict | None = None) -> DataFrame:
    """Run parameterised SQL over registered views (``?`` or ``:name`` markers)."""
    return spark.sql(sql, args=args) if args is not None else spark.sql(sql)


# ---------------------------------------------------------------- reports
def report_companies(kpi: DataFrame) -> DataFrame:
    """Companies present in the mart, with region type, by name."""
    return kpi.select("company_name", "region_type").distinct().orderBy(
        "company_name", "region_type"
    )


def _of_company(kpi: DataFrame, company: str | None) -> DataFrame:
    return kpi if company is None else kpi.where(F.col("company_name") == F.lit(company))


def report_company_kpis(kpi: DataFrame, company: str | None = DEFAULT_COMPANY,
                        strict: bool = False) -> DataFrame:
    """Monthly KPI rows of one company (exact name match), by month; of all companies for None.

    An unknown company gives no rows; with ``strict=True`` it raises
    ``LookupError`` instead (this runs a small existence query).
    """
    rows = _of_company(vw_company_monthly_kpis(kpi), company)
    if strict and rows.isEmpty():
        raise LookupError(f"unknown company: {company!r}")
    return rows.orderBy("month", "region_type", "company_name")


def report_benchmark(bench: DataFrame) -> DataFrame:
    """League table from best to worst overall rank."""
    return vw_company_benchmark(bench).orderBy(
        F.col("overall_rank").asc_nulls_last(), "company_name", "region_type"
    )


def report_data_quality(kpi: DataFrame) -> DataFrame:
    """Data-quality summary, worst average score first."""
    return vw_data_quality_summary(kpi).orderBy(
        F.col("avg_data_quality_score_pct").asc_nulls_first(), "company_name"
    )


def report_flags(kpi: DataFrame) -> DataFrame:
    """Company-months whose management flag is not OK."""
    return (
        kpi.where(F.col("management_flag") != F.lit("OK"))
        .select("company_name", "month", "management_flag", "saidi_hours_per_customer",
                "total_loss_pct", "data_quality_score_pct")
        .orderBy("month", "company_name")
    )


def report_worst_saidi(bench: DataFrame) -> DataFrame:
    """Every company by year-to-date SAIDI, worst first."""
    return bench.select(
        "company_name", "region_type", "saidi_ytd", "total_loss_pct_avg",
        "data_quality_score_pct_avg",
    ).orderBy(F.col("saidi_ytd").desc_nulls_last(), "company_name")


def report_high_losses(kpi: DataFrame, threshold: float = DEFAULT_LOSS_THRESHOLD) -> DataFrame:
    """Company-months with total loss strictly above ``threshold``, whatever their flag."""
    return (
        kpi.where(F.col("total_loss_pct") > F.lit(float(threshold)))
        .select("month", "company_name", "total_loss_pct", "non_technical_loss_pct",
                "management_flag")
        .orderBy(F.col("total_loss_pct").desc(), "company_name", "month")
    )


def report_lineage(kpi: DataFrame, outage_fact: DataFrame, commercial_fact: DataFrame,
                   company: str = DEFAULT_COMPANY, month: str = DEFAULT_MONTH) -> DataFrame:
    """One company-month traced from the mart back to both facts.

    The three sides pair on company and month only; a month missing from
    either fact gives no row. Each side is filtered to the one company-month
    before the joins, so the pairing is bounded by the few rows of a split
    month.
    """
    def pick(df: DataFrame) -> DataFrame:
        return df.where((F.col("company_name") == F.lit(company)) & (F.col("month") == F.lit(month)))

    k = pick(kpi).select("company_name", "month", "saidi_hours_per_customer", "total_loss_pct")
    o = pick(outage_fact).select("company_name", "month", "outage_events",
                                 "customer_minutes_interrupted")
    c = pick(commercial_fact).select("company_name", "month", "energy_injected_mwh",
                                     "energy_billed_mwh")
    return k.join(o, ["company_name", "month"]).join(c, ["company_name", "month"]).select(
        "company_name", "month", "saidi_hours_per_customer", "outage_events",
        "customer_minutes_interrupted", "energy_injected_mwh", "energy_billed_mwh",
        "total_loss_pct",
    )


def report_headline(kpi: DataFrame) -> DataFrame:
    """Headline cards per company, rounded half to even for display."""
    return kpi.groupBy("company_name").agg(
        F.bround(F.coalesce(F.sum("saidi_hours_per_customer"), F.lit(0.0)), 2).alias("saidi_ytd"),
        F.bround(F.avg("saifi_interruptions_per_customer"), 3).alias("saifi_avg"),
        F.bround(F.avg("total_loss_pct"), 2).alias("total_loss_pct_avg"),
    )


def report_trend(kpi: DataFrame, company: str | None = DEFAULT_COMPANY) -> DataFrame:
    """A company's monthly SAIDI and total loss as a long (month, variable, value) series.

    For None the series of all companies, with ``company_name`` in front.
    """
    keys = ["month"] if company is not None else ["company_name", "month"]
    measures = ["saidi_hours_per_customer", "total_loss_pct"]
    return _of_company(kpi, company).select(*keys, *measures).unpivot(keys, measures, "variable", "value")


def report_losses_collection(kpi: DataFrame, company: str | None = DEFAULT_COMPANY) -> DataFrame:
    """A company's monthly total, technical and non-technical loss and collection.

    For None the rows of all companies, with ``company_name`` in front.
    """
    name = [] if company is not None else ["company_name"]
    return (
        _of_company(kpi, company)
        .select(*name, "month", "region_type", "energy_injected_mwh", "total_loss_pct",
                "technical_loss_pct", "non_technical_loss_pct", "revenue_billed_egp_m",
                "collection_efficiency_pct")
        .orderBy("month", "region_type")
    )


def worst_feeders(feeder_months: DataFrame, top_n: int = 5) -> DataFrame:
    """Per company and month, the ``top_n`` feeders with the highest feeder-level SAIDI.

    ``feeder_months`` is the feeder-month outage rollup. Ties break on
    feeder_id; feeders without a SAIDI (no customer count) come last. Spark cuts
    each task's rows to the first ``top_n`` of a company-month before the shuffle,
    so a company that owns a large share of all feeders is no burden.
    """
    order = [F.col("feeder_saidi_hours").desc_nulls_last(), F.col("feeder_id").asc()]
    ranked = feeder_months.withColumn(
        "feeder_rank", F.row_number().over(Window.partitionBy("company_name", "month").orderBy(*order))
    ).where(F.col("feeder_rank") <= top_n)
    return ranked.select(
        "month", "company_name", F.col("feeder_rank").cast("bigint").alias("feeder_rank"), "feeder_id",
        "feeder_saidi_hours", "outage_events", "customer_minutes_interrupted", "connected_customers",
    ).orderBy("month", "company_name", "feeder_rank")
