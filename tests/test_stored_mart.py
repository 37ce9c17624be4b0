"""The event store, the outage register, row accounting and reports from stored tables, on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from gridmart.operators.accounting import mart_row_accounting
from gridmart.operators.register import outage_register
from gridmart.plans import refresh
from gridmart.plans.mart import KpiMart
from gridmart.plans.reporting import all_reports
from gridmart.schemas import OMS_REPORTS_VALIDATED
from gridmart.session import fresh_dir
from gridmart.sources.event_store import EventStore
from gridmart.sources.storage import VersionedFolder
from tests.builders import feeds


def report(i, link=None, day="2025-01-05", feeder_id="f1", **more):
    return dict(oms_report_id=f"o{i}", feeder_id=feeder_id, company="A", outage_date=day, customers_interrupted="10",
                reported_duration_min="30", linked_scada_event_id=link, **more)


def event(minutes, received, start="2025-01-05 10:00:00"):
    return dict(scada_event_id="s1", company="A", feeder_id="f1", event_start=start, event_end="2025-01-05 11:00:00",
                duration_min=minutes, received_at=dt.datetime(2025, 1, received))


FEEDERS = [dict(feeder_id=f, company="A", region_type="Urban", voltage_level="MV", feeder_name="AAA-1",
                connected_customers=100) for f in ("f1", "f2")]


def ids(store, month=None):
    rows = store.read()
    return sorted(r["oms_report_id"] for r in (rows.where(f"month = '{month}'") if month else rows).collect())


def test_deliveries_can_be_late_and_repeated(spark):
    def delivery(*rows):
        return KpiMart(feeds(spark, oms_reports=list(rows))).oms_validated

    store = EventStore(spark, fresh_dir(spark, "store"), OMS_REPORTS_VALIDATED)
    assert store.read().count() == 0
    store.load("2025-01", delivery(report(1), report(1), report(2, day="never")))
    store.load("2025-02", delivery(report(3), report(4, day="2025-02-01")))
    assert ids(store) == ["o1", "o1", "o2", "o3", "o4"]
    assert ids(store, "2025-01") == ["o1", "o1", "o3"]
    store.load("2025-01", delivery(report(1), report(5, day="2025-02-03")))
    assert ids(store) == ["o1", "o3", "o4", "o5"]
    plan = store.read().where("month = '2025-02'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan


def test_a_load_without_its_commit_is_not_seen(spark):
    store = EventStore(spark, fresh_dir(spark, "store"), OMS_REPORTS_VALIDATED)
    rows = KpiMart(feeds(spark, oms_reports=[report(1)])).oms_validated
    rows.write.partitionBy("month").parquet(f"{store.root}/loads/2025-01/versions/stopped")
    assert ids(store) == []
    VersionedFolder(spark, f"{store.root}/loads/2025-01").commit("stopped")
    assert ids(store) == ["o1"]


def test_reports_of_one_event_are_one_outage(spark):
    m = KpiMart(feeds(
        spark, feeder_master=FEEDERS,
        scada_events=[event("60", 5), event("45", 9), event("50", 9), event("99", 20, start=None)],
        oms_reports=[report(2, "s1", planned_flag=1, complaints_count=3), report(2, "s1", planned_flag=1, complaints_count=3),
                     report(1, "s1", day="2025-01-06"), report(3, "s1", feeder_id="f2"), report(4, "unknown"),
                     report(5, ""), report(6), report(7, "s1", feeder_id="f9")]))
    rows = {r["oms_report_id"]: r for r in outage_register(m.oms_validated, m.scada_validated, m.feeder_lookup).collect()}
    assert sorted(rows) == ["o1", "o3", "o4", "o5", "o6"]
    assert tuple(rows["o1"])[1:] == ("s1", "f1", "A", dt.date(2025, 1, 5), 2, 10, 1, 3, 50.0, "SCADA", 500.0)
    assert [(rows[i]["linked_scada_event_id"], rows[i]["duration_source"]) for i in ("o4", "o5")] == [
        ("unknown", "OMS"), (None, "OMS")]


def test_each_raw_row_is_accounted_for(spark):
    row = dict(month="2025-01", company="A", feeder_id="f1")
    m = KpiMart(feeds(
        spark, feeder_master=FEEDERS, oms_reports=[report(1), report(1), report(2, day=""), report(3, feeder_id="f9")],
        energy_balance=[row, row, {**row, "feeder_id": "f9"}], billing_collection=[row, {**row, "month": "2025-02"}],
        meter_quality=[row] * 3))
    found = mart_row_accounting(m.oms_validated, m.raw.energy_balance, m.raw.billing_collection, m.raw.meter_quality,
                                m.feeder_lookup).collect()
    assert {(r["source"], r["month"], r["outcome"]): (r["row_count"], r["times_counted"]) for r in found} == {
        ("oms", "2025-01", "counted"): (2, 2), ("oms", None, "invalid"): (1, 0), ("oms", "2025-01", "no_feeder"): (1, 0),
        ("energy", "2025-01", "counted_repeatedly"): (2, 6), ("energy", "2025-01", "no_feeder"): (1, 0),
        ("billing", "2025-01", "counted_repeatedly"): (1, 6), ("billing", "2025-02", "no_energy_row"): (1, 0),
        ("meter", "2025-01", "counted_repeatedly"): (3, 6)}


@pytest.fixture(scope="module")
def published(spark):
    """A mart published from one made-up feeder."""
    row = dict(month="2025-01", company="A", feeder_id="f1")
    raw = feeds(spark, feeder_master=FEEDERS[:1], energy_balance=[{**row, "energy_injected_mwh": 10.0, "energy_billed_mwh": 7.0}],
                billing_collection=[row], meter_quality=[row], oms_reports=[report(1)])
    data, root = fresh_dir(spark, "feeds"), fresh_dir(spark, "mart")
    for name, rows in raw.as_dict().items():
        rows.write.parquet(f"{data}/{name}.parquet")
    refresh.mart_refresh(spark, data, root)
    return root


def test_a_new_session_reports_from_the_published_mart(spark, published):
    session = spark.newSession()
    tables = refresh.read_published(session, published)
    refresh.register_published_views(session, tables)
    assert session.sql("SELECT total_loss_pct FROM vw_company_monthly_kpis").collect()[0][0] == pytest.approx(30)
    for name, rows in all_reports(tables).items():
        rows.collect()
        assert not any("scada_events" in f or "oms_" in f for f in rows.inputFiles()), name
    assert [r["month"] for r in all_reports(tables)["report_high_losses"].collect()] == ["2025-01"]
