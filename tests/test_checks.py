"""Data checks on small hand-built feeds (all ids and companies made up for the tests)."""

from __future__ import annotations

import datetime as dt

from gridmart.operators import checks
from gridmart.plans.mart import KpiMart
from tests.builders import feeds, frame

JAN = "2025-01-10 10:00:00"


def test_reconciliation_counts_known_unknown_and_unlinked_reports(spark):
    scada = [dict(scada_event_id="S1", company="A", feeder_id="f", event_start=JAN),
             dict(scada_event_id="S2", company="A", feeder_id="f", event_start=JAN),
             dict(scada_event_id="S3", company="A", feeder_id="f", event_start=None)]
    oms = [dict(oms_report_id=i, linked_scada_event_id=link, company="A", feeder_id="f",
                outage_date=date)
           for i, link, date in [("O1", "S1", "2025-01-10"), ("O2", "S3", "2025-01-11"),
                                 ("O3", "S9", "2025-01-12"), ("O4", "", "2025-01-13"),
                                 ("O5", None, "2025-01-14"), ("O6", "S2", None)]]
    mart = KpiMart(feeds(spark, scada_events=scada, oms_reports=oms))
    rows = checks.oms_scada_reconciliation(mart.raw.scada_events, mart.raw.oms_reports,
                                           mart.scada_validated, mart.oms_validated).collect()
    assert len(rows) == 1
    r = rows[0].asDict()
    assert (r["month"], r["company_name"]) == ("2025-01", "A")
    # S2 is named only by a report without a date; it still counts as reported.
    assert (r["scada_events"], r["reported_events"]) == (2, 2)
    assert (r["oms_reports"], r["linked_known"], r["linked_unknown"], r["unlinked"]) == (5, 2, 1, 2)


def test_duplicate_findings(spark):
    base = dict(source_system="SCADA", company="A", feeder_id="f", event_start=JAN,
                event_end=JAN, duration_min="5")
    scada = [dict(base, scada_event_id="S1"), dict(base, scada_event_id="S1"),
             dict(base, scada_event_id="S1"),
             dict(base, scada_event_id="S2"), dict(base, scada_event_id="S2", duration_min="7"),
             dict(base, scada_event_id=None), dict(base, scada_event_id=None),
             dict(base, scada_event_id="S3")]
    oms = [dict(oms_report_id="O1", linked_scada_event_id="S3", company="A", feeder_id="f"),
           dict(oms_report_id="O2", linked_scada_event_id="S3", company="A", feeder_id="f"),
           dict(oms_report_id="O3", linked_scada_event_id="", company="A", feeder_id="f"),
           dict(oms_report_id="O4", linked_scada_event_id="", company="A", feeder_id="f")]
    out = checks.duplicate_event_check(frame(spark, "scada_events", scada),
                                       frame(spark, "oms_reports", oms)).collect()
    found = {(r["source"], r["kind"], r["event_key"]): r["count"] for r in out}
    assert found == {
        ("SCADA", "repeated_row", "S1"): 2,
        ("SCADA", "repeated_row", None): 1,
        ("SCADA", "changed_resend", "S2"): 2,
        ("OMS", "multi_report", "S3"): 2,
    }


def test_feed_gaps_find_missing_and_repeated_months(spark):
    raw = feeds(spark,
                feeder_master=[dict(feeder_id="f", company="A", region_type="Urban",
                                    voltage_level="MV", feeder_name="X")],
                energy_balance=[dict(month=f"2025-{m:02d}", company="A", feeder_id="f")
                                for m in range(1, 13) if m != 3]
                + [dict(month="2025-3", company="A", feeder_id="f"),
                   dict(month="2025-05", company="A", feeder_id="f")],
                billing_collection=[dict(month=f"2025-{m:02d}", company="A", feeder_id="f")
                                    for m in range(1, 13)],
                meter_quality=[dict(month=f"2025-{m:02d}", company="Other", feeder_id="f")
                               for m in range(1, 13)])
    mart = KpiMart(raw)
    gaps = checks.monthly_feed_gaps(mart.feeder_lookup, raw.energy_balance, raw.billing_collection,
                                    raw.meter_quality).collect()
    assert {(r["feed"], r["month"], r["issue"], r["row_count"]) for r in gaps} == {
        ("energy", "2025-03", "missing", 0), ("energy", "2025-05", "repeated", 2)}


def test_late_arrivals_use_the_close_of_the_event_month(spark):
    rows = [dict(scada_event_id=str(i), company="A", feeder_id="f", event_start="2025-01-31 23:00:00",
                 received_at=received)
            for i, received in enumerate([dt.datetime(2025, 1, 31, 23, 59, 59),
                                          dt.datetime(2025, 2, 1, 0, 0, 0),
                                          dt.datetime(2025, 3, 5, 8, 0, 0)])]
    mart = KpiMart(feeds(spark, scada_events=rows))
    r = checks.late_arrivals_by_month(mart.scada_validated, mart.oms_validated).first()
    assert (r["source"], r["month"], r["rows_total"], r["rows_late"]) == ("SCADA", "2025-01", 3, 2)
    assert r["latest_arrival"] == dt.datetime(2025, 3, 5, 8, 0, 0)


def test_worst_feeders_match_a_plain_sort(spark):
    from gridmart.operators.reports import worst_feeders

    # One company owns most feeders; SAIDI values repeat so ties must break on feeder_id.
    rows = []
    for i in range(400):
        company = "Big" if i < 350 else "Small"
        for month in ("2025-01", "2025-02"):
            saidi = None if i % 97 == 0 else float((i * 7 + len(month)) % 13)
            rows.append((month, f"F{i:04d}", company, 100, 1, 10, 60.0, saidi))
    df = spark.createDataFrame(rows, "month string, feeder_id string, company_name string, "
                                     "connected_customers bigint, outage_events bigint, "
                                     "interrupted_customers bigint, customer_minutes_interrupted double, "
                                     "feeder_saidi_hours double")
    got = [(r["company_name"], r["month"], r["feeder_rank"], r["feeder_id"]) for r in worst_feeders(df, top_n=5).collect()]
    expected = []
    for company, month in {(r[2], r[0]) for r in rows}:
        own = [r for r in rows if (r[2], r[0]) == (company, month)]
        own.sort(key=lambda r: (r[7] is None, -(r[7] or 0.0), r[1]))
        expected += [(company, month, rank, r[1]) for rank, r in enumerate(own[:5], 1)]
    assert sorted(got) == sorted(expected) and len(got) == 20


def test_energy_and_commercial_feed_rules(spark):
    energy = frame(spark, "energy_balance", [
        dict(month="2025-01", company="A", feeder_id=f, energy_injected_mwh=i, energy_billed_mwh=b,
             estimated_technical_loss_mwh=t)
        for f, i, b, t in [("ok", 100.0, 80.0, 5.0), ("null", None, 80.0, 5.0), ("zero", 0.0, 5.0, 0.0),
                           ("neg", 100.0, -1.0, 5.0), ("over", 100.0, 120.0, 0.0),
                           ("tech", 100.0, 90.0, 20.0)]])
    issues = {r["feeder_id"]: r["issue"] for r in checks.energy_balance_check(energy).collect()}
    assert issues == {"null": "missing_value", "zero": "nonpositive_injected", "neg": "negative_value",
                      "over": "billed_exceeds_injected", "tech": "technical_exceeds_total_loss"}
    billing = frame(spark, "billing_collection", [
        dict(month=m, company="A", feeder_id=f, revenue_billed_egp_m=1.0, revenue_collected_egp_m=c,
             billing_records_count=10, billing_error_count=e)
        for f, m, c, e in [("ok", "2025-01", 1.0, 1), ("month", "2025-1", 1.0, 1),
                           ("space", "2025-01 ", 1.0, 1), ("m13", "2025-13", 1.0, 1),
                           ("null", "2025-01", None, 1), ("neg", "2025-01", -1.0, 1),
                           ("ratio", "2025-01", 1.5, 1), ("errors", "2025-01", 1.0, 11)]])
    meter = frame(spark, "meter_quality", [
        dict(month="2025-02", company="A", feeder_id="m", expected_meter_reads=10, actual_meter_reads=11,
             estimated_reads=0, manual_corrections=0)])
    flags = {(r["feed"], r["feeder_id"]): r["validation_flag"]
             for r in checks.commercial_feed_validation(billing, meter).collect()}
    assert flags == {
        ("billing", "ok"): "valid", ("billing", "month"): "malformed_month",
        ("billing", "space"): "malformed_month", ("billing", "m13"): "malformed_month",
        ("billing", "null"): "missing_value", ("billing", "neg"): "negative_value",
        ("billing", "ratio"): "ratio_above_100", ("billing", "errors"): "ratio_above_100",
        ("meter", "m"): "ratio_above_100",
    }


def test_customer_count_issues(spark):
    raw = feeds(spark,
                feeder_master=[dict(feeder_id=f, company="A", region_type="Urban", voltage_level="MV",
                                    feeder_name="X", connected_customers=n)
                               for f, n in [("f1", 100), ("f2", None), ("f3", -5)]],
                oms_reports=[dict(oms_report_id=i, company="A", feeder_id=f, customers_interrupted=c,
                                  reported_duration_min="5", outage_date="2025-01-01")
                             for i, f, c in [("O1", "f1", "100"), ("O2", "f1", "101"),
                                             ("O3", "f2", "1"), ("O4", "f3", "1"),
                                             ("O5", "f9", "1000"), ("O6", "f1", "n/a")]])
    mart = KpiMart(raw)
    got = {r["oms_report_id"]: r["issue"]
           for r in checks.customer_count_check(mart.oms_validated, mart.feeder_lookup).collect()}
    assert got == {"O2": "exceeds_connected", "O3": "feeder_customers_missing",
                   "O4": "feeder_customers_negative"}


def test_spine_covers_the_requested_months(spark):
    raw = feeds(spark, feeder_master=[dict(feeder_id="f", company="A", region_type="Urban",
                                           voltage_level="MV", feeder_name="X")])
    spine = checks.feeder_month_spine(KpiMart(raw).feeder_lookup, "2024-11", "2025-02")
    assert [r["month"] for r in spine.orderBy("month").collect()] == [
        "2024-11", "2024-12", "2025-01", "2025-02"]
