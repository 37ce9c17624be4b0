"""Small raw feeds built in the tests, with unspecified columns left NULL.

All companies, feeders and events here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gridmart.schemas import RAW_TABLES
from gridmart.sources.tables import RawFeeds

RECEIVED = dt.datetime(2025, 1, 31, 12, 0, 0)


def frame(spark: SparkSession, feed: str, rows: list[dict]) -> DataFrame:
    schema = RAW_TABLES[feed]
    defaults = {"received_at": RECEIVED} if "received_at" in schema.fieldNames() else {}
    data = [tuple({**defaults, **r}.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def feeds(spark: SparkSession, **tables: list[dict]) -> RawFeeds:
    return RawFeeds(**{name: frame(spark, name, tables.get(name, [])) for name in RAW_TABLES})


def golden_feeds(spark: SparkSession, drop_f2_energy: bool = False) -> RawFeeds:
    """Three companies and four feeders in January 2025, worked by hand in the tests."""
    feeder_rows = [
        dict(feeder_id="f1", company="A", region_type="Urban", voltage_level="MV", feeder_name="AAA-1",
             connected_customers=1000),
        dict(feeder_id="f2", company="A", region_type="Urban", voltage_level="MV", feeder_name="AAA-2",
             connected_customers=1000),
        dict(feeder_id="f3", company="B", region_type="Rural", voltage_level="MV", feeder_name="BBB-1",
             connected_customers=500),
        dict(feeder_id="f4", company="C", region_type="Mixed", voltage_level="MV", feeder_name="CCC-1",
             connected_customers=800),
    ]
    energy = [
        dict(month="2025-01", company="A", feeder_id="f1", energy_injected_mwh=100.0,
             energy_billed_mwh=90.0, estimated_technical_loss_mwh=6.0),
        dict(month="2025-01", company="A", feeder_id="f2", energy_injected_mwh=100.0,
             energy_billed_mwh=80.0, estimated_technical_loss_mwh=8.0),
        dict(month="2025-01", company="B", feeder_id="f3", energy_injected_mwh=50.0,
             energy_billed_mwh=40.0, estimated_technical_loss_mwh=5.0),
        dict(month="2025-01", company="C", feeder_id="f4", energy_injected_mwh=80.0,
             energy_billed_mwh=64.0, estimated_technical_loss_mwh=4.0),
    ]
    if drop_f2_energy:
        energy = [r for r in energy if r["feeder_id"] != "f2"]
    billing = [
        dict(month="2025-01", company="A", feeder_id="f1", revenue_billed_egp_m=10.0,
             revenue_collected_egp_m=9.0, billing_records_count=1000, billing_error_count=10),
        dict(month="2025-01", company="A", feeder_id="f2", revenue_billed_egp_m=10.0,
             revenue_collected_egp_m=8.0, billing_records_count=1000, billing_error_count=30),
        dict(month="2025-01", company="B", feeder_id="f3", revenue_billed_egp_m=4.0,
             revenue_collected_egp_m=3.0, billing_records_count=500, billing_error_count=0),
    ]
    meter = [
        dict(month="2025-01", company=c, feeder_id=f, expected_meter_reads=e, actual_meter_reads=a,
             estimated_reads=0, manual_corrections=0)
        for c, f, e, a in [("A", "f1", 1000, 950), ("A", "f2", 1000, 850), ("B", "f3", 500, 400),
                           ("C", "f4", 800, 800)]
    ]
    scada = [
        dict(scada_event_id=f"S{i}", source_system="SCADA", company=c, feeder_id=f,
             event_start=start, event_end="2025-01-03 11:00:00", duration_min="60")
        for i, (c, f, start) in enumerate([
            ("A", "f1", "2025-01-03 10:00:00"), ("B", "f3", "2025-01-03 10:00:00"),
            ("C", "f4", "2025-01-03 10:00:00"), ("A", "f2", None)])
    ]
    oms = [
        dict(oms_report_id=f"O{i}", source_system="OMS", company=c, feeder_id=f, outage_date=d,
             customers_interrupted=n, reported_duration_min=m, planned_flag=0, complaints_count=1)
        for i, (c, f, d, n, m) in enumerate([
            ("A", "f1", "2025-01-05", "600", "60"), ("A", "f2", "2025-01-09", "400", "120"),
            ("B", "f3", "2025-01-11", "500", "90"), ("B", "f3", "2025-01-12", "100", "0"),
            ("A", "f1", "", "10", "10")])
    ]
    return feeds(spark, feeder_master=feeder_rows, energy_balance=energy, billing_collection=billing,
                 meter_quality=meter, scada_events=scada, oms_reports=oms)
