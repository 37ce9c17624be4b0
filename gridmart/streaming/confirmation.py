"""Outage reports that no SCADA event confirms in time, raised while reports and events keep arriving.

Reports and events meet in a stream-to-stream join. Watermarks tell when no confirming
event can arrive any more: then a report without one is raised and leaves the state, as do
events too old to confirm anything. Reports without a link never enter the join, so they
don't gather on one key; they are raised at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridmart.schemas import OMS_REPORTS, SCADA_EVENTS
from gridmart.sources.tables import conform
from gridmart.streaming.jobs import read_landing, trigger

#: An event confirms a report if it came at most so long before it, or after it.
EARLIEST, LATEST = dt.timedelta(days=60), dt.timedelta(hours=24)
UNCONFIRMED = ("oms_report_id string, linked_scada_event_id string, company_name string, feeder_id string, "
               "received_at timestamp_ntz, reason string")
#: Link and event id of the rows that close the landing folders; they confirm each other.
_CLOSING = "closing row"


def _interval(length: dt.timedelta) -> str:
    return f"INTERVAL {int(length.total_seconds())} SECONDS"


def unconfirmed_reports(reports: DataFrame, events: DataFrame, lateness: str = "1 hour") -> DataFrame:
    """Streaming rows of :data:`UNCONFIRMED` from streams of raw reports and events.

    Rows may arrive up to ``lateness`` behind newer ones.
    """
    fields = ["oms_report_id", "linked_scada_event_id", "company_name", "feeder_id", "received_at"]
    reports = conform(reports).select(*fields)
    has_link = F.coalesce(F.col("linked_scada_event_id") != "", F.lit(False))
    without = reports.where(~has_link).withColumn("reason", F.lit("no_link"))
    linked = (reports.where(has_link).withColumn("reported", F.col("received_at").cast("timestamp"))
              .withWatermark("reported", lateness))
    events = (events.where("scada_event_id IS NOT NULL")
              .select("scada_event_id", F.col("received_at").cast("timestamp").alias("recorded"))
              .withWatermark("recorded", lateness))
    confirms = F.expr(f"""linked_scada_event_id = scada_event_id AND recorded >= reported - {_interval(EARLIEST)}
                          AND recorded <= reported + {_interval(LATEST)}""")
    open_ = linked.join(events, confirms, "left_outer").where("scada_event_id IS NULL")
    return without.unionByName(open_.select(*fields, F.lit("no_event").alias("reason")))


def start_unconfirmed_reports(spark: SparkSession, oms_landing: str, scada_landing: str, table_path: str, checkpoint: str,
                              available_now: bool = True, interval: str = "1 minute",
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append unconfirmed reports to a table as their time passes; a restart goes on from ``checkpoint``."""
    found = unconfirmed_reports(read_landing(spark, oms_landing, OMS_REPORTS, max_files_per_trigger),
                                read_landing(spark, scada_landing, SCADA_EVENTS, max_files_per_trigger))
    writer = found.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return trigger(writer, available_now, interval).start(table_path)


def close_landing(spark: SparkSession, oms_landing: str, scada_landing: str, last_arrival: dt.datetime) -> None:
    """Tell the stream that nothing more will arrive, so that its next run raises all reports still waiting.

    Lands one row in each folder, dated after the time in which the last report could be confirmed.
    """
    at = last_arrival + 2 * LATEST
    for path, schema, row in (
            (oms_landing, OMS_REPORTS, {"linked_scada_event_id": _CLOSING, "received_at": at}),
            (scada_landing, SCADA_EVENTS, {"scada_event_id": _CLOSING, "received_at": at})):
        spark.createDataFrame([tuple(map(row.get, schema.fieldNames()))], schema).write.mode("append").parquet(path)


def read_unconfirmed(spark: SparkSession, table_path: str) -> DataFrame:
    """The reports raised so far."""
    return spark.read.schema(UNCONFIRMED).parquet(table_path)
