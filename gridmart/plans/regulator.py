"""The annual reliability return for the regulator, with the tables that prove its figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart.operators import register, reliability
from gridmart.operators.kpis import caidi, saidi, saifi
from gridmart.plans.batch import write_tables
from gridmart.plans.mart import KpiMart
from gridmart.sources.storage import VersionedFolder

PLANNED, MAJOR_EVENT, EVERYDAY = "planned", "major_event", "everyday"


def reliability_return(outages: DataFrame, event_days: DataFrame, feeders: DataFrame, base: DataFrame) -> DataFrame:
    """Outages, customer minutes and indices per year, company and category: planned, major event or everyday.

    ``outages`` is the outage register and ``event_days`` come from
    :func:`gridmart.operators.reliability.major_event_days`. Outages are summed per feeder
    and day before they meet either dimension.
    """
    daily = outages.groupBy("company_name", "feeder_id", "outage_date", "planned_flag").agg(
        F.count("*").alias("outages"), F.sum("customers_interrupted").alias("interrupted_customers"),
        F.sum("customer_minutes_interrupted").alias("customer_minutes_interrupted"))
    regions = feeders.select("feeder_id", "company_name", "region_type")
    major = event_days.where("is_major_event").select("company_name", "region_type", "outage_date", "is_major_event")
    category = F.when(F.col("planned_flag") == 1, PLANNED).when(F.col("is_major_event"), MAJOR_EVENT).otherwise(EVERYDAY)
    keys = ["year", "company_name", "category"]
    measures = ["outages", "interrupted_customers", "customer_minutes_interrupted"]
    sums = (daily.join(regions, ["feeder_id", "company_name"]).join(major, major.columns[:3], "left")
            .withColumns({"year": F.year("outage_date").cast("long"), "category": category})
            .groupBy(*keys).agg(*(F.sum(m).alias(m) for m in measures)))
    customers = base.groupBy("company_name").agg(F.sum("total_customers").alias("total_customers"))
    indices = sums.join(customers, "company_name", "left").withColumns({
        "saidi_hours_per_customer": saidi(F.col("customer_minutes_interrupted"), F.col("total_customers")),
        "saifi_interruptions_per_customer": saifi(F.col("interrupted_customers"), F.col("total_customers"))})
    return indices.select(*keys, *measures, "total_customers", "saidi_hours_per_customer", "saifi_interruptions_per_customer",
                          caidi(F.col("saidi_hours_per_customer"), F.col("saifi_interruptions_per_customer"))
                          .alias("caidi_minutes_per_interruption"))


def regulatory_return(spark: SparkSession, mart: KpiMart, out_dir: str) -> DataFrame:
    """Store the outage register, the event days and the return as one version, and give the return as stored."""
    store = VersionedFolder(spark, out_dir)
    version = store.new_version()
    evidence = write_tables(spark, {
        "outage_register": register.outage_register(mart.oms_validated, mart.scada_validated, mart.feeder_lookup),
        "major_event_days": reliability.major_event_days(mart.oms_validated, mart.feeder_lookup, mart.customer_base),
    }, store.path(version))
    figures = reliability_return(*evidence.values(), mart.feeder_lookup, mart.customer_base)
    stored = write_tables(spark, {"regulatory_return": figures}, store.path(version))
    store.commit(version)
    return stored["regulatory_return"]
