"""Edge cases of validation rules, parsing, ranks and the quality score.

All rows here are made up for the tests, malformed values included.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridmart.functions import average_rank, parse_date, parse_number, parse_timestamp
from gridmart.operators import checks, kpis, validation
from gridmart.operators.kpis import management_flag
from gridmart.plans.mart import KpiMart
from tests.builders import feeds, frame, golden_feeds


def flags(df):
    return [r["validation_flag"] for r in df.collect()]


def test_scada_first_failing_rule_wins(spark):
    rows = [
        dict(scada_event_id="1", event_start="2025-01-01 00:00:00", event_end=None, duration_min="-5"),
        dict(scada_event_id="2", event_start=None, event_end="2025-01-01 00:00:00", duration_min=None),
        dict(scada_event_id="3", event_start="2025-01-01 00:00:00", event_end="2025-01-01 00:00:00", duration_min="0"),
        dict(scada_event_id="4", event_start="2025-01-01 00:00:00", event_end="2025-01-02 00:00:00", duration_min="1440"),
        dict(scada_event_id="5", event_start="2025-01-01 00:00:00", event_end="2025-01-02 00:00:00", duration_min="1441"),
        dict(scada_event_id="6", event_start="01/02/2025 00:00:00", event_end="2025-01-02 00:00:00", duration_min="10"),
    ]
    out = validation.validate_scada(frame(spark, "scada_events", rows)).orderBy("scada_event_id")
    assert flags(out) == ["missing_end_time", "missing_duration", "negative_or_zero_duration",
                          "valid", "duration_above_24h", "missing_start_time"]
    months = [r["month"] for r in out.collect()]
    assert months == ["2025-01", None, "2025-01", "2025-01", "2025-01", None]


def test_oms_first_failing_rule_wins(spark):
    rows = [
        dict(oms_report_id="1", outage_date=None, customers_interrupted="-1", reported_duration_min="2000"),
        dict(oms_report_id="2", outage_date="2025-01-01", customers_interrupted="-1", reported_duration_min="NaN"),
        dict(oms_report_id="3", outage_date=None, customers_interrupted="n/a", reported_duration_min="5"),
        dict(oms_report_id="4", outage_date="2025-02-30", customers_interrupted="0", reported_duration_min="5"),
        dict(oms_report_id="5", outage_date=" 2025-02-28 ", customers_interrupted="123.0", reported_duration_min="1440"),
        dict(oms_report_id="6", outage_date="2025-02-28", customers_interrupted="-0.5", reported_duration_min="5"),
    ]
    out = validation.validate_oms(frame(spark, "oms_reports", rows)).orderBy("oms_report_id").collect()
    assert [r["validation_flag"] for r in out] == [
        "duration_above_24h", "invalid_duration", "invalid_customer_count", "missing_outage_date",
        "valid", "invalid_customer_count"]
    assert out[4]["customers_interrupted"] == 123 and out[4]["month"] == "2025-02"
    assert out[5]["customers_interrupted"] == 0


@pytest.mark.parametrize("text,expected", [
    ("12", 12.0), ("-5", -5.0), ("12.0", 12.0), (" 7 ", 7.0), ("+3", 3.0),
    ("NaN", None), ("12d", None), ("12m", None), ("x", None), ("", None), ("1e3", None),
    ("Infinity", None), (None, None),
])
def test_parse_number(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(parse_number("s").alias("v")).first()["v"]
    assert got == expected


@pytest.mark.parametrize("text,ok", [
    ("2025-01-02 03:04:05", True), ("2025-01-02T03:04:05", True), (" 2025-01-02 03:04:05 ", True),
    ("2025-02-30 10:00:00", False), ("2025-01-02 24:00:00", False), ("02/01/2025 03:04:05", False),
    ("2025-1-2 03:04:05", False), ("2025-01-02 03:04:05.5", False), ("", False),
])
def test_parse_timestamp(spark, text, ok):
    got = spark.createDataFrame([(text,)], "s string").select(parse_timestamp("s").alias("v")).first()["v"]
    assert (got is not None) == ok


def test_parse_date_rejects_impossible_days(spark):
    df = spark.createDataFrame([("2025-02-30",), ("2025-02-28",), ("28/02/2025",)], "s string")
    assert [r["v"] is not None for r in df.select(parse_date("s").alias("v")).collect()] == [False, True, False]


def test_average_rank_ties_and_nulls(spark):
    values = [1.0, 1.0, 2.0, 3.0, 3.0, 3.0, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
    out = df.select("i", average_rank("v").alias("r"),
                    F.floor(average_rank("v")).alias("t")).orderBy("i").collect()
    assert [r["r"] for r in out] == [1.5, 1.5, 3.0, 5.0, 5.0, 5.0, None]
    assert [r["t"] for r in out] == [1, 1, 3, 5, 5, 5, None]
    desc = df.select("i", average_rank("v", ascending=False).alias("r")).orderBy("i").collect()
    assert [r["r"] for r in desc] == [5.5, 5.5, 4.0, 2.0, 2.0, 2.0, None]


def test_flag_thresholds_are_strict(spark):
    df = spark.createDataFrame([(92.0, 1.2, 18.0), (91.99, 5.0, 50.0), (None, None, None)],
                               "score double, saidi double, loss double")
    got = [r[0] for r in df.select(management_flag(F.col("score"), F.col("saidi"), F.col("loss"))).collect()]
    assert got == ["OK", "Data quality risk", "OK"]


def test_validity_counts_ids_but_flags_every_row(spark):
    rows = [dict(scada_event_id="1", company="A", feeder_id="f", event_start="2025-01-01 00:00:00",
                 event_end="2025-01-01 01:00:00", duration_min="60"),
            dict(scada_event_id=None, company="A", feeder_id="f", event_start="2025-01-01 00:00:00",
                 event_end="2025-01-01 01:00:00", duration_min="60")]
    v = kpis.scada_validity(validation.validate_scada(frame(spark, "scada_events", rows))).first()
    assert (v["scada_records"], v["valid_scada_records"], v["scada_validity_pct"]) == (1, 2, 200.0)


def test_zero_injected_energy_gives_null_loss_without_error(spark):
    raw = golden_feeds(spark)
    energy = frame(spark, "energy_balance", [dict(month="2025-01", company="C", feeder_id="f4",
                                                  energy_injected_mwh=0.0, energy_billed_mwh=5.0,
                                                  estimated_technical_loss_mwh=0.0)])
    mart = KpiMart(raw.__class__(**{**raw.as_dict(), "energy_balance": energy}))
    row = [r for r in mart.kpi_monthly_company.collect() if r["company_name"] == "C"][0]
    assert row["total_loss_pct"] is None and row["technical_loss_pct"] is None


def test_zero_customers_interrupted_gives_null_caidi(spark):
    raw = feeds(spark,
                feeder_master=[dict(feeder_id="f", company="A", region_type="Urban", voltage_level="MV",
                                    feeder_name="X", connected_customers=100)],
                oms_reports=[dict(oms_report_id="1", company="A", feeder_id="f", outage_date="2025-01-01",
                                  customers_interrupted="0", reported_duration_min="30")])
    row = KpiMart(raw).reliability_indices.first()
    assert row["saifi_interruptions_per_customer"] == 0.0
    assert row["caidi_minutes_per_interruption"] is None


def test_mean_loss_is_of_monthly_ratios(spark):
    rows = [dict(company_name="A", region_type="Urban", saidi_hours_per_customer=None,
                 total_loss_pct=10.0), dict(company_name="A", region_type="Urban",
                                            saidi_hours_per_customer=None, total_loss_pct=20.0)]
    from gridmart.operators.benchmark import company_rollup
    from gridmart.schemas import KPI_MONTHLY_COMPANY
    data = [tuple(r.get(f.name) for f in KPI_MONTHLY_COMPANY.fields) for r in rows]
    got = company_rollup(spark.createDataFrame(data, KPI_MONTHLY_COMPANY)).first()
    assert got["total_loss_pct_avg"] == 15.0 and got["saidi_ytd"] == 0.0


def test_sample_is_repeatable_and_independent_of_partitioning(spark, sf001):
    raw = KpiMart.load(spark, sf001).raw.scada_events
    a = checks.sample_by_id(raw, "scada_event_id").select("scada_event_id").distinct()
    b = checks.sample_by_id(raw.repartition(7), "scada_event_id").select("scada_event_id").distinct()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    other = checks.sample_by_id(raw, "scada_event_id", seed=8).select("scada_event_id").distinct()
    assert other.exceptAll(a).count() > 0
    ids = raw.where(F.col("scada_event_id").isNotNull()).select("scada_event_id").distinct()
    share = checks.sample_by_id(ids, "scada_event_id").count() / ids.count()
    assert abs(share - 0.72) < 0.02
    kept = checks.sample_by_id(raw, "scada_event_id").groupBy("scada_event_id").count().alias("k")
    total = raw.groupBy("scada_event_id").count().alias("t")
    pairs = kept.join(total, F.col("k.scada_event_id").eqNullSafe(F.col("t.scada_event_id")))
    assert pairs.count() == kept.count()
    assert pairs.where(F.col("k.count") != F.col("t.count")).count() == 0


def test_unknown_company_gives_no_rows_or_raises_in_strict_mode(spark):
    from gridmart.operators import reports
    kpi = KpiMart(golden_feeds(spark)).kpi_monthly_company
    assert reports.report_company_kpis(kpi, "a").count() == 0
    with pytest.raises(LookupError):
        reports.report_company_kpis(kpi, "Nobody", strict=True)
    assert reports.report_company_kpis(kpi, "A", strict=True).count() == 1
