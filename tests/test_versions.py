"""Mart versions, KPI functions in SQL, delivered CSV folders, month layout, report order and unconfirmed reports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridmart.operators import formulas, reports
from gridmart.plans import versions
from gridmart.plans.mart import KpiMart
from gridmart.schemas import BENCHMARK_DISTRIBUTION_COMPANIES, KPI_MONTHLY_COMPANY
from gridmart.streaming import confirmation
from tests.builders import feeds, frame, golden_feeds


def kpi_rows(spark, *rows):
    names = KPI_MONTHLY_COMPANY.fieldNames()
    keys = dict(company_name="A", region_type="Urban", total_customers=10)
    return spark.createDataFrame([tuple({**keys, **r}.get(n) for n in names) for r in rows], KPI_MONTHLY_COMPANY)


def test_a_refresh_writes_touched_months_alone_and_keeps_the_old_version(spark, tmp_path):
    mart = versions.MartVersions(spark, str(tmp_path))
    old = kpi_rows(spark, dict(month="2025-01", saidi_hours_per_customer=1.0), dict(month="2025-02", saidi_hours_per_customer=2.0),
                   dict(month="2025-3 ", saidi_hours_per_customer=3.0))
    new = kpi_rows(spark, dict(month="2025-01", saidi_hours_per_customer=9.0), dict(month="2025-02", saidi_hours_per_customer=5.0),
                   dict(month="2025-04", saidi_hours_per_customer=4.0))
    assert mart.current() == 0 and mart.read().count() == 0
    assert mart.publish(old) == 1 and mart.publish(new, ["2025-02", "2025-04"]) == 2
    seen = [sorted((r["month"], r["saidi_hours_per_customer"], r["written_in_version"]) for r in mart.read(n).collect())
            for n in (1, 2)]
    assert seen == [[("2025-01", 1.0, 1), ("2025-02", 2.0, 1), ("2025-3 ", 3.0, 1)],
                    [("2025-01", 1.0, 1), ("2025-02", 5.0, 2), ("2025-04", 4.0, 2), ("2025-3 ", 3.0, 1)]]
    assert sorted(p.name for p in tmp_path.glob("kpi/version=2/*/month=*")) == ["month=2025-02", "month=2025-04"]
    assert mart.ranking(1).first()["saidi_ytd"] == 6.0 and mart.ranking().first()["saidi_ytd"] == 13.0
    assert {(r["month"], r["change"]) for r in mart.diff(1, 2).collect()} == {("2025-02", "changed"), ("2025-04", "inserted")}
    assert mart.publish(new, []) == 3 and mart.diff(2, 3).count() == 0


def test_a_stopped_refresh_stays_invisible(spark, tmp_path, monkeypatch):
    mart = versions.MartVersions(spark, str(tmp_path))
    mart.publish(kpi_rows(spark, dict(month="2025-01")))

    def stop(kpi):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(versions.benchmark, "company_benchmark", stop)
        mart.publish(kpi_rows(spark, dict(month="2025-02")), ["2025-02"])
    assert mart.current() == 1 and [r["month"] for r in mart.read().collect()] == ["2025-01"]
    assert mart.publish(kpi_rows(spark, dict(month="2025-02")), ["2025-02"]) == 2 and mart.read().count() == 2


def test_planted_changes_are_found(spark):
    before = kpi_rows(spark, dict(month="2025-01", saidi_hours_per_customer=1.0, outage_events=5, management_flag="OK"),
                      dict(month="2025-02"), dict(month="2025-03", saidi_hours_per_customer=1.0))
    after = kpi_rows(spark, dict(month="2025-01", saidi_hours_per_customer=2.0, outage_events=None, management_flag="OK"),
                     dict(month="2025-03", saidi_hours_per_customer=1.0 + 1e-12), dict(month="2025-04"))
    found = {r["month"]: r for r in versions.compare_marts(before, after).collect()}
    assert {m: r["change"] for m, r in found.items()} == {"2025-01": "changed", "2025-02": "deleted", "2025-04": "inserted"}
    assert found["2025-01"]["changed_columns"] == ["outage_events", "saidi_hours_per_customer"]
    assert (found["2025-01"]["saidi_before"], found["2025-01"]["saidi_after"]) == (1.0, 2.0)


def test_sql_functions_give_the_marts_figures(spark):
    kpi = KpiMart(golden_feeds(spark)).kpi_monthly_company
    formulas.register_kpi_functions(spark)
    calls = {
        "saidi_hours_per_customer": "saidi_hours(customer_minutes_interrupted, total_customers)",
        "saifi_interruptions_per_customer": "saifi(interrupted_customers, total_customers)",
        "caidi_minutes_per_interruption": "caidi_minutes(saidi_hours_per_customer, saifi_interruptions_per_customer)",
        "total_loss_pct": "total_loss_pct(energy_injected_mwh, energy_billed_mwh)",
        "technical_loss_pct": "technical_loss_pct(energy_injected_mwh, estimated_technical_loss_mwh)",
        "non_technical_loss_pct": "non_technical_loss_pct(energy_injected_mwh, energy_billed_mwh, estimated_technical_loss_mwh)",
        "management_flag": "management_flag(data_quality_score_pct, saidi_hours_per_customer, total_loss_pct)"}
    called = spark.sql("SELECT " + ", ".join(f"{call} AS {name}" for name, call in calls.items()) + " FROM {kpi}", kpi=kpi)
    assert "Python" not in called._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, called.collect()), key=str) == sorted(map(tuple, kpi.select(*calls).collect()), key=str)


def test_reports_come_in_their_order(spark):
    def table(rows):
        names = BENCHMARK_DISTRIBUTION_COMPANIES.fieldNames()
        return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], BENCHMARK_DISTRIBUTION_COMPANIES)

    bench = table([dict(company_name=c, overall_rank=r) for c, r in (("C", 2), ("B", 2), ("A", 3), ("D", 1))]).repartition(4)
    assert [r["overall_rank"] for r in reports.report_benchmark(bench).collect()] == [1, 2, 2, 3]
    kpi = kpi_rows(spark, *(dict(month="2025-01", company_name=c, data_quality_score_pct=s)
                            for c, s in (("A", 95.0), ("B", 90.0), ("C", 95.0), ("D", 99.0)))).repartition(4)
    scores = [r[c] for r in reports.report_data_quality(kpi).collect() for c in r.asDict() if "score" in c]
    assert scores == [90.0, 95.0, 95.0, 99.0]


def test_unconfirmed_reports_are_raised_in_time_and_once(spark, tmp_path):
    oms, scada, table, progress = (str(tmp_path / n) for n in ("oms", "scada", "table", "progress"))
    start = dt.datetime(2025, 3, 1)

    def land(reports, events):
        frame(spark, "oms_reports", [dict(oms_report_id=i, linked_scada_event_id=link, received_at=start + dt.timedelta(hours=h))
                                     for i, link, h in reports]).write.mode("append").parquet(oms)
        frame(spark, "scada_events", [dict(scada_event_id=i, received_at=start + dt.timedelta(hours=h))
                                      for i, h in events]).write.mode("append").parquet(scada)
        confirmation.start_unconfirmed_reports(spark, oms, scada, table, progress).awaitTermination()
        return sorted((r["oms_report_id"], r["reason"]) for r in confirmation.read_unconfirmed(spark, table).collect())

    assert land([("early", "s1", 0), ("none", "", 0), ("lost", "s0", 0), ("lost", "s0", 0)], [("s9", 0)]) == [("none", "no_link")]
    known = [("lost", "no_event"), ("lost", "no_event"), ("none", "no_link")]
    assert land([("late", "s2", 48)], [("s1", 24), ("s1", 24), ("s3", 48)]) == known  # confirmed at the last moment
    assert land([], [("s2", 73)]) == known
    confirmation.close_landing(spark, oms, scada, start + dt.timedelta(hours=73))
    assert land([], []) == [("late", "no_event"), *known]
