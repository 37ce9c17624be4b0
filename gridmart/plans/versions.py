"""A KPI mart whose versions share the months that did not change.

Every version has a manifest: for each month the folder that holds it. A refresh after
late deliveries computes and writes only the months that these rows touch, and its
manifest takes all other months over from the version before. Folders lie at
``kpi/version=<number>/run=<id>/month=<yyyy-MM>``, so a stopped run leaves a folder that
no manifest names. The commit marker makes a version visible with its manifest and company
ranking together; earlier versions stay readable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from gridmart.operators import benchmark
from gridmart.operators.kpis import PAIR_KEYS
from gridmart.plans.mart import KpiMart
from gridmart.rules import DEFAULT_RULES, MartRules
from gridmart.schemas import BENCHMARK_DISTRIBUTION_COMPANIES, KPI_MONTHLY_COMPANY
from gridmart.sources.storage import VersionedFolder, list_names
from gridmart.sources.tables import RawFeeds

_LAYOUT = StructType([*KPI_MONTHLY_COMPANY.fields, StructField("version", LongType()), StructField("run", StringType())])
#: Numbers of two versions are equal if they differ by at most this share of the larger one.
TOLERANCE = 1e-9


class MartVersions:
    """Numbered versions of the KPI mart and its company ranking under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = VersionedFolder(spark, root)

    def current(self) -> int:
        """Number of the newest version, 0 before the first."""
        return len(self.store.committed())

    def _name(self, number: int) -> str:
        return self.store.committed()[number - 1]

    def manifest(self, number: int) -> dict[str, str]:
        """Folder of each month of a version: one entry for each month of the calendar."""
        if number == 0:
            return {}
        rows = self.spark.read.schema("month string, folder string").parquet(self.store.path(self._name(number), "manifest"))
        return {r["month"]: r["folder"] for r in rows.collect()}

    def _read_folders(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], _LAYOUT)
        base = f"{self.store.root}/kpi"
        return self.spark.read.schema(_LAYOUT).option("basePath", base).parquet(*(f"{base}/{f}" for f in sorted(folders)))

    def read(self, number: int | None = None) -> DataFrame:
        """The KPI rows of a version (the newest by default) and ``written_in_version``."""
        folders = self.manifest(self.current() if number is None else number).values()
        return self._read_folders(list(folders)).select(
            *KPI_MONTHLY_COMPANY.fieldNames(), F.col("version").alias("written_in_version"))

    def ranking(self, number: int | None = None) -> DataFrame:
        """The company ranking of a version."""
        path = self.store.path(self._name(number or self.current()), "benchmark_distribution_companies")
        return self.spark.read.schema(BENCHMARK_DISTRIBUTION_COMPANIES).parquet(path)

    def publish(self, kpi: DataFrame, months: list[str] | None = None) -> int:
        """Write the next version from the rows of ``kpi``, and return its number.

        With ``months`` only these are taken from ``kpi``, and all others from the version before.
        """
        number, name = self.current() + 1, self.store.new_version()
        if months is not None:
            kpi = kpi.where(F.col("month").isin(months))
        own = f"version={number}/run={name}"
        kpi.repartition("month").write.partitionBy("month").parquet(f"{self.store.root}/kpi/{own}")
        taken_over = {} if months is None else {
            month: folder for month, folder in self.manifest(number - 1).items() if month not in {f"month={m}" for m in months}}
        written = [f for f in list_names(self.spark, f"{self.store.root}/kpi/{own}") if f.startswith("month=")]
        manifest = {**taken_over, **{month: f"{own}/{month}" for month in written}}
        (self.spark.createDataFrame(list(manifest.items()), "month string, folder string").coalesce(1)
         .write.parquet(self.store.path(name, "manifest")))
        whole = self._read_folders(list(manifest.values())).select(KPI_MONTHLY_COMPANY.fieldNames())
        benchmark.company_benchmark(whole).write.parquet(self.store.path(name, "benchmark_distribution_companies"))
        self.store.commit(name)
        return number

    def diff(self, first: int, second: int) -> DataFrame:
        """Rows that differ between two versions; months that both keep in the same folder are not read."""
        before, after = self.manifest(first), self.manifest(second)
        sides = [self._read_folders([f for month, f in own.items() if other.get(month) != f])
                 for own, other in ((before, after), (after, before))]
        return compare_marts(*sides)


def months_touched(late: RawFeeds, rules: MartRules = DEFAULT_RULES) -> list[str]:
    """Months that validation gives to at least one event or report, valid or not."""
    mart = KpiMart(late, rules)
    months = mart.scada_validated.select("month").union(mart.oms_validated.select("month")).distinct()
    return sorted(r["month"] for r in months.where("month IS NOT NULL").collect())


def received(raw: RawFeeds, condition: Column) -> RawFeeds:
    """The feeds with only those events and reports whose arrival meets ``condition``."""
    return RawFeeds(**{**raw.as_dict(), "scada_events": raw.scada_events.where(condition),
                       "oms_reports": raw.oms_reports.where(condition)})


def publish_before_and_after(versions: MartVersions, raw: RawFeeds, cutoff: str, until: str | None = None,
                             rules: MartRules = DEFAULT_RULES) -> None:
    """Publish the mart of what was received before ``cutoff``, then refresh it with what came later.

    Later rows count up to ``until``, if given. A month filter on the mart reaches the
    validated events, so the refresh sums only the touched months.
    """
    before, later = (F.col("received_at") < F.lit(t).cast("timestamp_ntz") if t else F.lit(True) for t in (cutoff, until))
    versions.publish(KpiMart(received(raw, before), rules).kpi_monthly_company)
    months = months_touched(received(raw, later & ~before), rules)
    versions.publish(KpiMart(received(raw, later), rules).kpi_monthly_company, months)


def _differs(field: StructField) -> Column:
    a, b = F.col(f"before.{field.name}"), F.col(f"after.{field.name}")
    if isinstance(field.dataType, (DoubleType, LongType)):
        close = F.abs(a - b) <= F.greatest(F.abs(a), F.abs(b)) * F.lit(TOLERANCE)
        return ~F.coalesce(close, a.isNull() & b.isNull())
    return ~a.eqNullSafe(b)


def compare_marts(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row for each mart row that only one side has, or whose values differ."""
    fields = [f for f in KPI_MONTHLY_COMPANY.fields if f.name not in PAIR_KEYS]
    before, after = (side.select(*PAIR_KEYS, F.struct(*(f.name for f in fields)).alias(name))
                     for side, name in ((before, "before"), (after, "after")))
    columns = F.array_compact(F.array(*(F.when(_differs(f), F.lit(f.name)) for f in fields)))
    both = F.col("before").isNotNull() & F.col("after").isNotNull()
    change = F.when(F.col("before").isNull(), "inserted").when(F.col("after").isNull(), "deleted").otherwise("changed")
    shown = {"saidi": "saidi_hours_per_customer", "score": "data_quality_score_pct", "flag": "management_flag"}
    return (before.join(after, list(PAIR_KEYS), "full").withColumn("changed_columns", F.when(both, columns))
            .where("changed_columns IS NULL OR size(changed_columns) > 0")
            .select(*PAIR_KEYS, change.alias("change"), "changed_columns",
                    *(F.col(f"{side}.{column}").alias(f"{name}_{side}") for name, column in shown.items()
                      for side in ("before", "after"))))
