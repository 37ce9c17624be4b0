"""Causes, feeder ranks, event days and losses of a few made-up outages, worked by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from gridmart.functions.expressions import parse_date, parse_number, parse_timestamp
from gridmart.operators import reliability, reports
from gridmart.plans.mart import KpiMart
from tests.builders import feeds


def feeder(i, company="A", customers=100):
    return dict(feeder_id=f"f{i}", company=company, region_type="Urban", connected_customers=customers)


def report(i, feeder_id, link=None, minutes="60", day="2025-01-05"):
    return dict(oms_report_id=f"o{i}", feeder_id=feeder_id, company="A", outage_date=day, customers_interrupted="50",
                reported_duration_min=minutes, linked_scada_event_id=link)


@pytest.fixture(scope="module")
def mart(spark):
    late = dt.datetime(2025, 3, 1)
    raw = feeds(
        spark,
        feeder_master=[feeder(1), feeder(2), feeder(3), feeder(4, customers=None)],
        scada_events=[dict(scada_event_id="s1", cause=" Storm "), dict(scada_event_id="s1", cause="Cable", received_at=late),
                      dict(scada_event_id="s1", cause="Bird", received_at=late), dict(scada_event_id="s2", cause=" ")],
        oms_reports=[report(1, "f1", "s1"), report(2, "f1", "s2", "120"), report(3, "f2", ""), report(4, "f2", None),
                     report(5, "f2", "unknown"), report(6, "f4", "s1", day="2025-02-30"), report(7, "f9", "s1")],
        energy_balance=[dict(month="2025-01", company="A", feeder_id="f1", energy_injected_mwh=100.0,
                             energy_billed_mwh=80.0, estimated_technical_loss_mwh=5.0)] * 2
        + [dict(month="2025-02", company="A", feeder_id="f1", energy_injected_mwh=100.0)],
        billing_collection=[dict(month="2025-01", company="A", feeder_id="f1", revenue_billed_egp_m=4.0,
                                 revenue_collected_egp_m=3.0)],
        customer_master=[dict(customer_id="c1", feeder_id="f1", meter_type="Smart", active=1)] * 2
        + [dict(customer_id="c2", feeder_id="f1", meter_type="AMR", active=1),
           dict(customer_id="c3", feeder_id="f1", meter_type="AMR", active=0)],
    )
    return KpiMart(raw)


def test_causes(mart):
    rows = {r["cause"]: r for r in reliability.cause_breakdown(
        mart.oms_validated, mart.raw.scada_events, mart.feeder_lookup, mart.customer_base).collect()}
    assert {c: (r["outage_events"], r["customer_minutes_interrupted"]) for c, r in rows.items()} == {
        "bird": (1, 3000.0), "unattributed": (4, 15000.0)}
    assert rows["unattributed"]["mean_duration_min"] == 75.0
    assert rows["bird"]["saidi_hours_per_customer"] == pytest.approx(3000 / 300 / 60)


def test_feeders_are_ranked_within_their_company(mart):
    rows = {r["feeder_id"]: r for r in reliability.feeder_reliability_ranking(
        mart.feeder_monthly_outages, mart.feeder_lookup).collect()}
    assert {f: (r["outage_events"], r["saidi_rank"], r["outage_rank"]) for f, r in rows.items()} == {
        "f1": (2, 2.5, 3.0), "f2": (3, 2.5, 4.0), "f3": (0, 1.0, 1.5), "f4": (0, None, 1.5)}


def test_a_storm_stands_out(spark):
    days = [report(i, "f1", minutes=str(10 + i % 3), day=f"2025-01-{i + 1:02d}") for i in range(28)]
    m = KpiMart(feeds(spark, feeder_master=[feeder(1)], oms_reports=[*days, report(99, "f1", minutes="1000", day="2025-02-01")]))
    rows = reliability.major_event_days(m.oms_validated, m.feeder_lookup, m.customer_base).collect()
    logs = [math.log(r["saidi_minutes"]) for r in rows]
    mean = sum(logs) / len(logs)
    beta = math.sqrt(sum((x - mean) ** 2 for x in logs) / (len(logs) - 1))
    assert all(r["threshold_minutes"] == pytest.approx(math.exp(mean + 2.5 * beta)) for r in rows)
    assert [r["outage_date"] for r in rows if r["is_major_event"]] == [dt.date(2025, 2, 1)]


def test_losses_count_repeated_rows_once(mart):
    rows = reliability.feeder_loss_profile(mart.raw.energy_balance, mart.raw.billing_collection,
                                           mart.raw.customer_master, mart.feeder_lookup).collect()
    assert [tuple(r)[3:] for r in rows] == [(100.0, 80.0, 15.0, 20.0, 15.0, 75.0, 50.0)]


@pytest.mark.parametrize("parse,good", [(parse_number, "12"), (parse_date, "2025-01-02"),
                                        (parse_timestamp, "2025-01-02 03:04:05")])
def test_a_trailing_line_break_is_no_value(spark, parse, good):
    rows = spark.createDataFrame([(good,), (good + "\n",)], "t string").select(parse("t")).collect()
    assert rows[0][0] is not None and rows[1][0] is None


def test_lineage_shows_the_facts_behind_a_split_month(spark):
    m = KpiMart(feeds(spark, feeder_master=[feeder(1), feeder(2)], oms_reports=[report(1, "f1"), report(2, "f2")],
                      energy_balance=[dict(month="2025-01", company="A", feeder_id="f1", energy_injected_mwh=9.0)]))
    assert m.kpi_monthly_company.count() == 2  # 200 customers on one side, 100 on the other
    rows = reports.report_lineage(m.kpi_monthly_company, m.fact_monthly_outages, m.fact_monthly_commercial,
                                  "A", "2025-01").collect()
    assert len(rows) == 2
