"""A January worked by hand: KPIs, flags and ranks of three companies."""

from __future__ import annotations

import pytest
from gridmart.plans.mart import KpiMart
from tests.builders import golden_feeds


def by_company(df, *cols):
    return {r["company_name"]: tuple(r[c] for c in cols) for r in df.collect()}


KPI_COLS = ("saidi_hours_per_customer", "saifi_interruptions_per_customer",
            "caidi_minutes_per_interruption", "total_loss_pct", "technical_loss_pct",
            "non_technical_loss_pct", "collection_efficiency_pct", "meter_read_completeness_pct",
            "billing_error_rate_pct", "scada_validity_pct", "oms_validity_pct",
            "data_quality_score_pct", "management_flag")

EXPECTED_KPI = {
    "A": (0.7, 0.5, 84.0, 15.0, 7.0, 8.0, 85.0, 90.0, 2.0, 100.0, 100.0, 97.2, "OK"),
    "B": (1.5, 1.0, 90.0, 20.0, 10.0, 10.0, 75.0, 80.0, 0.0, 100.0, 50.0, 80.0, "Data quality risk"),
    "C": (None, None, None, 20.0, 5.0, 15.0, None, 100.0, None, 100.0, None, 55.0, "Data quality risk"),
}

RANK_COLS = ("saidi_ytd", "saidi_ytd_rank", "total_loss_pct_avg_rank",
             "non_technical_loss_pct_avg_rank", "collection_efficiency_pct_avg_rank",
             "data_quality_score_pct_avg_rank", "benchmark_score", "overall_rank")

EXPECTED_RANKS = {
    "A": (0.7, 2.0, 1.0, 1.0, 1.0, 1.0, 1.2, 1),
    "B": (1.5, 3.0, 2.5, 2.0, 2.0, 2.0, 2.3, 2),
    "C": (0.0, 1.0, 2.5, 3.0, None, 3.0, 2.375, 3),
}


def assert_close_tuple(actual, expected):
    assert len(actual) == len(expected)
    for a, e in zip(actual, expected):
        if e is None or isinstance(e, str):
            assert a == e
        else:
            assert a == pytest.approx(e, rel=1e-9, abs=1e-9)


def test_golden_kpis(spark):
    mart = KpiMart(golden_feeds(spark))
    got = by_company(mart.kpi_monthly_company, *KPI_COLS)
    assert set(got) == set(EXPECTED_KPI)
    for company, expected in EXPECTED_KPI.items():
        assert_close_tuple(got[company], expected)


def test_golden_ranks(spark):
    mart = KpiMart(golden_feeds(spark))
    got = by_company(mart.company_benchmark, *RANK_COLS)
    for company, expected in EXPECTED_RANKS.items():
        assert_close_tuple(got[company], expected)


def test_golden_outage_fact_counts_valid_matched_reports_only(spark):
    mart = KpiMart(golden_feeds(spark))
    rows = {r["company_name"]: r for r in mart.fact_monthly_outages.collect()}
    assert set(rows) == {"A", "B"}
    assert rows["A"]["outage_events"] == 2 and rows["A"]["customer_minutes_interrupted"] == 84000.0
    assert rows["A"]["total_customers"] == 2000 and rows["A"]["feeder_count"] == 2
    assert rows["B"]["outage_events"] == 1


def test_revenue_sums_are_zero_without_billing_rows(spark):
    mart = KpiMart(golden_feeds(spark))
    c = [r for r in mart.fact_monthly_commercial.collect() if r["company_name"] == "C"][0]
    assert c["revenue_billed_egp_m"] == 0.0 and c["billing_records_count"] == 0
