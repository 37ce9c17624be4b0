"""Audited, all-or-nothing publication of the reporting mart.

A refresh conforms the fourteen mart tables, runs the four integrity audits
on them before writing anything, and only then writes every table into a
new version folder. The version becomes visible through a single commit
marker once all writes have succeeded, and the three reporting views are
registered over it. Readers therefore never see a mix of old and new
tables; a refresh stopped part-way leaves the previous version current and
is simply run again.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart.operators import audits, reports
from gridmart.plans.batch import with_stored_tables, write_table
from gridmart.plans.mart import KpiMart
from gridmart.rules import DEFAULT_RULES, MartRules
from gridmart.schemas import MART_TABLES
from gridmart.sources.storage import VersionedFolder

ROW_COUNT_TABLES = {
    "companies": "dim_company",
    "feeders": "dim_feeder",
    "scada_raw": "scada_events_raw",
    "oms_raw": "oms_outage_reports_raw",
    "monthly_kpis": "kpi_monthly_company",
    "benchmark": "benchmark_distribution_companies",
}
WRITE_THREADS = 4
VIEWS = ("vw_company_monthly_kpis", "vw_company_benchmark", "vw_data_quality_summary")


class MartAuditError(RuntimeError):
    """Raised when an integrity audit finds violations; nothing was published.

    ``path`` holds every violation as Parquet, ``violations`` reads it.
    """

    def __init__(self, violations: DataFrame, path: str, counts: list):
        self.violations, self.path = violations, path
        self.total = sum(r["count"] for r in counts)
        lines = "\n".join(f"  {r[0]}, {r[1]}: {r['count']}" for r in counts)
        super().__init__(f"{self.total} audit violation(s), stored in {path}; mart not published.\n{lines}")


def run_audits(tables: dict[str, DataFrame], mirrors: dict[str, str] | None = None) -> DataFrame:
    """All four audits over the given mart tables, as one violations DataFrame.

    ``mirrors`` names tables that are row-for-row projections of another
    (see :data:`gridmart.operators.audits.VALIDATED_MIRRORS`).
    """
    return reduce(DataFrame.unionByName, [
        audits.audit_unique(tables, mirrors),
        audits.audit_not_null(tables, mirrors),
        audits.audit_domain(tables["dim_company"], tables["dim_feeder"]),
        audits.audit_foreign_key(tables, mirrors),
    ])


def conform_tables(mart: KpiMart) -> dict[str, DataFrame]:
    """The fourteen mart tables, each cast to its declared schema."""
    tables = mart.mart_tables()
    return {
        name: tables[name].select([F.col(f.name).cast(f.dataType).alias(f.name)
                                   for f in schema.fields])
        for name, schema in MART_TABLES.items()
    }


def read_published(spark: SparkSession, root: str, version: str | None = None) -> dict[str, DataFrame]:
    """The tables of a published version (the current one by default)."""
    store = VersionedFolder(spark, root)
    version = version or store.current()
    if version is None:
        raise LookupError(f"no published mart under {root}")
    return {name: spark.read.schema(schema).parquet(store.path(version, name)).select(schema.fieldNames())
            for name, schema in MART_TABLES.items()}


def register_published_views(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Register the published tables and the three reporting views as temp views."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    reports.register_views(tables["kpi_monthly_company"], tables["benchmark_distribution_companies"])


def mart_refresh(spark: SparkSession, data_dir: str, mart_root: str,
                 rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Audit, then publish the fourteen mart tables and three views as one version.

    Raises :class:`MartAuditError` (publishing nothing, the previous version
    staying current) when any audit finds a violation; every violation is stored
    below ``mart_root``. Otherwise returns the row counts of the main tables of the
    newly published version.
    """
    store = VersionedFolder(spark, mart_root)
    version = store.new_version()
    # The company-level tables feed several audits and the write, so they are built once.
    # Row-level tables are written only after the audits.
    tables = conform_tables(with_stored_tables(KpiMart.load(spark, data_dir, rules), f"{store.root}/audited/{version}"))
    found_path = f"{store.root}/audit_violations/{version}"
    found = run_audits(tables, audits.VALIDATED_MIRRORS)
    found.write.parquet(found_path)
    violations = spark.read.schema(found.schema).parquet(found_path)
    # One row for each table and check, however many rows they found.
    counts = violations.groupBy(*violations.columns[:2]).count().orderBy(*violations.columns[:2]).collect()
    if counts:
        raise MartAuditError(violations, found_path, counts)
    # The tables are independent; Spark runs jobs from several threads side by side.
    with ThreadPoolExecutor(max_workers=WRITE_THREADS) as pool:
        writes = [pool.submit(write_table, df, store.path(version), name)
                  for name, df in tables.items()]
        for write in writes:
            write.result()
    store.commit(version)

    register_published_views(spark, read_published(spark, mart_root, version))
    return published_row_counts(spark, mart_root)


def published_row_counts(spark: SparkSession, mart_root: str) -> DataFrame:
    """Row counts of the main tables of the current version."""
    published = read_published(spark, mart_root)
    return reduce(DataFrame.unionByName, [
        published[table].agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(label).alias("table_name"), "row_count")
        for label, table in ROW_COUNT_TABLES.items()
    ])
