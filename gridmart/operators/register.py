"""The outage register: repeated reports and SCADA records consolidated into one row per outage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.operators.reliability import counted_reports
from gridmart.rules import VALID


def event_durations(scada_validated: DataFrame) -> DataFrame:
    """Duration of each SCADA event: that of its valid row received last, the longest of equals."""
    last = F.max(F.struct("received_at", "duration_min"))["duration_min"]
    return (scada_validated.where((F.col("validation_flag") == VALID) & F.col("scada_event_id").isNotNull())
            .groupBy("scada_event_id").agg(last.alias("event_min")))


def outage_register(oms_validated: DataFrame, scada_validated: DataFrame, feeders: DataFrame) -> DataFrame:
    """One row per outage: the reports of one feeder that name the same SCADA event, or a report without one.

    Copies of a report count once. A report without a link takes its own id as the key
    on which outages and events meet, so that such reports never gather on one key.
    """
    link = F.when(F.col("linked_scada_event_id") != "", F.col("linked_scada_event_id"))
    reports = counted_reports(oms_validated, feeders).select(
        "feeder_id", "company_name", link.alias("link"), "oms_report_id", "outage_date", "customers_interrupted",
        "reported_duration_min", "planned_flag", "complaints_count").distinct()
    outages = (
        reports.withColumn("key", F.coalesce("link", "oms_report_id"))
        .groupBy("feeder_id", "company_name", "link", "key").agg(
            F.min("oms_report_id").alias("oms_report_id"),
            F.min("outage_date").alias("outage_date"),
            F.count("*").alias("report_count"),
            F.max("customers_interrupted").alias("customers_interrupted"),
            F.max(F.when(F.col("planned_flag") == 1, 1).otherwise(0)).cast("long").alias("planned_flag"),
            F.coalesce(F.sum("complaints_count"), F.lit(0)).alias("complaints_count"),
            F.max("reported_duration_min").alias("reported_min")))
    events = event_durations(scada_validated)
    known = F.col("link").isNotNull() & (F.col("key") == F.col("scada_event_id"))
    duration = F.coalesce("event_min", "reported_min")
    return outages.join(events, known, "left").select(
        "oms_report_id", F.col("link").alias("linked_scada_event_id"), "feeder_id", "company_name", "outage_date",
        "report_count", "customers_interrupted", "planned_flag", "complaints_count", duration.alias("duration_min"),
        F.when(F.col("event_min").isNotNull(), "SCADA").otherwise("OMS").alias("duration_source"),
        (F.col("customers_interrupted") * duration).alias("customer_minutes_interrupted"))
