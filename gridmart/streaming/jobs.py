"""Streaming validation, the live outage fact and the live KPI mart.

Late rows are never dropped: no watermark is set. That is safe for the
stateful jobs because their state is keyed by month, company and feeder: it
grows with the calendar and the network, not with the event volume.

The maintained tables are published as versions, one per attempt at a
micro-batch, through :class:`VersionedFolder`. A micro-batch replayed after a
failure writes a folder of its own with the same content, so no reader ever
sees files change, and results are exactly-once without a transactional table
format. Old versions are company-level tables of a few files and are never
deleted here; expire them by the storage's retention rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gridmart.operators import benchmark, dimensions, facts, kpis, validation
from gridmart.rules import DEFAULT_RULES, VALID, MartRules
from gridmart.schemas import (
    BENCHMARK_DISTRIBUTION_COMPANIES,
    FACT_MONTHLY_OUTAGES,
    KPI_MONTHLY_COMPANY,
    OMS_REPORTS,
    SCADA_EVENTS,
    SCADA_EVENTS_VALIDATED,
    OMS_REPORTS_VALIDATED,
)
from gridmart.sources.storage import VersionedFolder
from gridmart.sources.tables import RawFeeds


def read_landing(spark: SparkSession, path: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream Parquet files as they land under ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


# ------------------------------------------------------------ validation streams

def start_scada_validation(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
                           rules: MartRules = DEFAULT_RULES, available_now: bool = True,
                           interval: str = "1 minute",
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Validate SCADA events as they land and append them to the validated table.

    Validation is per row, so nothing waits for other rows and nothing is
    dropped for lateness. The Parquet file sink records committed files in its
    own log, which makes the appends exactly-once across restarts.
    """
    events = read_landing(spark, landing, SCADA_EVENTS, max_files_per_trigger)
    writer = (validation.validate_scada(events, rules).writeStream.format("parquet")
              .outputMode("append").option("checkpointLocation", checkpoint))
    return trigger(writer, available_now, interval).start(table_path)


def start_oms_validation(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
                         rules: MartRules = DEFAULT_RULES, available_now: bool = True,
                         interval: str = "1 minute",
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Validate OMS reports as they land and append them to the validated table."""
    reports = read_landing(spark, landing, OMS_REPORTS, max_files_per_trigger)
    writer = (validation.validate_oms(reports, rules).writeStream.format("parquet")
              .outputMode("append").option("checkpointLocation", checkpoint))
    return trigger(writer, available_now, interval).start(table_path)


def read_validated(spark: SparkSession, table_path: str, kind: str) -> DataFrame:
    """The validated table written by a validation stream (committed files only)."""
    schema = SCADA_EVENTS_VALIDATED if kind == "scada" else OMS_REPORTS_VALIDATED
    return spark.read.schema(schema).parquet(table_path)


# ------------------------------------------------------------ live outage fact

def _write_static(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def start_outage_fact_stream(spark: SparkSession, landing: str, feeder_master: DataFrame,
                             root: str, checkpoint: str, rules: MartRules = DEFAULT_RULES,
                             available_now: bool = True, interval: str = "1 minute",
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the monthly outage fact current as OMS reports land.

    Valid reports are summed in Spark's state store per month, company and feeder;
    only these sums meet the static feeder dimension, so a busy feeder is one row.
    Each micro-batch publishes the complete fact as a new version under
    ``root``; a late report revises its own month's row.
    """
    store = VersionedFolder(spark, root)
    static_dir = f"{store.root}/static/{store.new_version()}"
    feeders = _write_static(spark, dimensions.dim_feeder(feeder_master), f"{static_dir}/dim_feeder")
    base = _write_static(spark, dimensions.customer_base(feeders), f"{static_dir}/customer_base")
    reports = validation.validate_oms(read_landing(spark, landing, OMS_REPORTS, max_files_per_trigger), rules)
    valid = reports.where(F.col("validation_flag") == VALID)
    sums = valid.groupBy("month", "company_name", "feeder_id").agg(
        F.count("oms_report_id").alias("outage_events"),
        F.sum("customers_interrupted").alias("interrupted_customers"),
        F.sum(F.col("customers_interrupted") * F.col("reported_duration_min"))
        .alias("customer_minutes_interrupted"),
        F.sum("planned_flag").alias("planned_events"),
        F.sum("complaints_count").alias("complaints_count"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        fact = facts.fact_from_feeder_sums(batch, feeders, base)
        version = store.new_version()
        fact.write.parquet(store.path(version, "fact_monthly_outages"))
        store.commit(version)

    writer = (sums.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return trigger(writer, available_now, interval).start()


def read_current(spark: SparkSession, root: str, table: str, schema: StructType) -> DataFrame:
    """The newest published version of a maintained table (empty before the first batch)."""
    store = VersionedFolder(spark, root)
    version = store.current()
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(store.path(version, table))


# ------------------------------------------------------------ live KPI mart

def _scada_contributions(scada: DataFrame) -> DataFrame:
    return scada.where(F.col("month").isNotNull()).select(
        F.lit("scada_validity").alias("kind"), "month", "company_name",
        F.lit(None).cast("string").alias("feeder_id"),
        F.col("scada_event_id").isNotNull().cast("bigint").alias("records"),
        (F.col("validation_flag") == VALID).cast("bigint").alias("valid"),
        *[F.lit(None).cast(t).alias(c) for c, t in
          (("events", "bigint"), ("interrupted", "bigint"), ("minutes", "double"),
           ("planned", "bigint"), ("complaints", "bigint"))],
    )


def _oms_contributions(oms: DataFrame) -> DataFrame:
    """Each report contributes to OMS validity and, when valid, to its feeder's outage sums."""
    validity = F.struct(
        F.lit("oms_validity").alias("kind"),
        F.lit(None).cast("string").alias("feeder_id"),
        F.col("oms_report_id").isNotNull().cast("bigint").alias("records"),
        (F.col("validation_flag") == VALID).cast("bigint").alias("valid"),
        F.lit(None).cast("bigint").alias("events"),
        F.lit(None).cast("bigint").alias("interrupted"),
        F.lit(None).cast("double").alias("minutes"),
        F.lit(None).cast("bigint").alias("planned"),
        F.lit(None).cast("bigint").alias("complaints"),
    )
    outage = F.struct(
        F.lit("outage").alias("kind"),
        F.col("feeder_id").alias("feeder_id"),
        F.lit(None).cast("bigint").alias("records"),
        F.lit(None).cast("bigint").alias("valid"),
        F.col("oms_report_id").isNotNull().cast("bigint").alias("events"),
        F.col("customers_interrupted").alias("interrupted"),
        (F.col("customers_interrupted") * F.col("reported_duration_min")).alias("minutes"),
        F.col("planned_flag").alias("planned"),
        F.col("complaints_count").alias("complaints"),
    )
    counts_outage = F.col("validation_flag") == VALID
    parts = F.when(counts_outage, F.array(validity, outage)).otherwise(F.array(validity))
    rows = oms.where(F.col("month").isNotNull()).select(
        "month", "company_name", F.explode(parts).alias("c"))
    return rows.select("c.kind", "month", "company_name", "c.feeder_id", "c.records", "c.valid",
                       "c.events", "c.interrupted", "c.minutes", "c.planned", "c.complaints")


def mart_from_sums(sums: DataFrame, commercial: DataFrame, feeders: DataFrame, base: DataFrame,
                   rules: MartRules = DEFAULT_RULES) -> tuple[DataFrame, DataFrame]:
    """KPI mart and ranking from the maintained sums and the static commercial fact."""
    outage_sums = sums.where(F.col("kind") == "outage").select(
        "month", "company_name", "feeder_id",
        F.col("events").alias("outage_events"), F.col("interrupted").alias("interrupted_customers"),
        F.col("minutes").alias("customer_minutes_interrupted"),
        F.col("planned").alias("planned_events"), F.col("complaints").alias("complaints_count"),
    )
    outage = facts.fact_from_feeder_sums(outage_sums, feeders, base)

    def validity(kind: str, prefix: str) -> DataFrame:
        return sums.where(F.col("kind") == kind).select(
            "month", "company_name",
            F.col("records").alias(f"{prefix}_records"), F.col("valid").alias(f"valid_{prefix}_records"),
            (F.try_divide(F.col("valid"), F.col("records")) * F.lit(100.0)).alias(f"{prefix}_validity_pct"),
        )

    kpi = kpis.kpi_monthly_company(outage, commercial, validity("scada_validity", "scada"),
                                   validity("oms_validity", "oms"), rules)
    return kpi, benchmark.company_benchmark(kpi)


def start_kpi_mart_stream(spark: SparkSession, scada_landing: str, oms_landing: str,
                          static: RawFeeds, root: str, checkpoint: str,
                          rules: MartRules = DEFAULT_RULES, available_now: bool = True,
                          interval: str = "1 minute",
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the KPI mart and the company ranking current as events and reports land.

    Both streams feed one stateful aggregation keyed by (kind, month,
    company, feeder): SCADA and OMS validity counts and the outage sums.
    The feeder dimension and the three monthly feeds are static; the
    commercial fact is computed once, written under ``root`` and read by every
    micro-batch. Each micro-batch rebuilds the company x month mart and the
    ranking from the (small) complete state and publishes both as one version.
    """
    store = VersionedFolder(spark, root)
    static_dir = f"{store.root}/static/{store.new_version()}"
    feeders = _write_static(spark, dimensions.dim_feeder(static.feeder_master), f"{static_dir}/dim_feeder")
    base = _write_static(spark, dimensions.customer_base(feeders), f"{static_dir}/customer_base")
    commercial = _write_static(
        spark,
        facts.fact_monthly_commercial(static.energy_balance, static.billing_collection,
                                      static.meter_quality, feeders),
        f"{static_dir}/fact_monthly_commercial",
    )
    scada = validation.validate_scada(
        read_landing(spark, scada_landing, SCADA_EVENTS, max_files_per_trigger), rules)
    oms = validation.validate_oms(
        read_landing(spark, oms_landing, OMS_REPORTS, max_files_per_trigger), rules)
    contributions = _scada_contributions(scada).unionByName(_oms_contributions(oms))
    sums = contributions.groupBy("kind", "month", "company_name", "feeder_id").agg(
        F.sum("records").alias("records"), F.sum("valid").alias("valid"),
        F.sum("events").alias("events"), F.sum("interrupted").alias("interrupted"),
        F.sum("minutes").alias("minutes"), F.sum("planned").alias("planned"),
        F.sum("complaints").alias("complaints"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        state = batch.persist()
        try:
            kpi, bench = mart_from_sums(state, commercial, feeders, base, rules)
            version = store.new_version()
            kpi.write.parquet(store.path(version, "kpi_monthly_company"))
            bench.write.parquet(
                store.path(version, "benchmark_distribution_companies"))
            store.commit(version)
        finally:
            state.unpersist()

    writer = (sums.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return trigger(writer, available_now, interval).start()


def read_current_mart(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The newest published KPI mart and ranking of a live mart."""
    return (read_current(spark, root, "kpi_monthly_company", KPI_MONTHLY_COMPANY),
            read_current(spark, root, "benchmark_distribution_companies",
                         BENCHMARK_DISTRIBUTION_COMPANIES))
