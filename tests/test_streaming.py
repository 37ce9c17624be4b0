"""Streaming jobs end equal to their batch counterparts, across a stop and restart."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gridmart.plans.mart import KpiMart
from gridmart.schemas import FACT_MONTHLY_OUTAGES
from gridmart.sources.storage import VersionedFolder
from gridmart.sources.tables import read_raw
from gridmart.streaming import jobs
from tests.conftest import assert_same_rows


def land(spark, data_dir, feed, landing, first_half):
    """Append one half of a raw table (split at its median arrival time) to a landing folder."""
    raw = read_raw(spark, data_dir, feed)
    cutoff = raw.select(F.percentile_approx("received_at", 0.5)).first()[0]
    part = raw.where(F.col("received_at") < cutoff) if first_half else raw.where(F.col("received_at") >= cutoff)
    part.repartitionByRange(2, "received_at").write.mode("append").parquet(landing)


def same(actual, expected):
    assert actual.columns == expected.columns
    assert_same_rows([tuple(r) for r in actual.collect()], [tuple(r) for r in expected.collect()],
                     actual.columns)


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="gridmart-stream-")


def test_scada_validation_stream_restarts_without_loss_or_repeats(spark, sf0001, work):
    landing, table, ckpt = f"{work}/landing", f"{work}/table", f"{work}/ckpt"
    land(spark, sf0001, "scada_events", landing, True)
    jobs.start_scada_validation(spark, landing, table, ckpt, max_files_per_trigger=1).awaitTermination()
    first = jobs.read_validated(spark, table, "scada").count()
    assert 0 < first
    land(spark, sf0001, "scada_events", landing, False)
    jobs.start_scada_validation(spark, landing, table, ckpt, max_files_per_trigger=1).awaitTermination()
    same(jobs.read_validated(spark, table, "scada"), KpiMart.load(spark, sf0001).scada_validated)


def test_oms_validation_stream_matches_batch(spark, sf0001, work):
    landing, table, ckpt = f"{work}/landing", f"{work}/table", f"{work}/ckpt"
    land(spark, sf0001, "oms_reports", landing, True)
    land(spark, sf0001, "oms_reports", landing, False)
    jobs.start_oms_validation(spark, landing, table, ckpt, max_files_per_trigger=1).awaitTermination()
    jobs.start_oms_validation(spark, landing, table, ckpt).awaitTermination()
    same(jobs.read_validated(spark, table, "oms"), KpiMart.load(spark, sf0001).oms_validated)


def test_outage_fact_stream_revises_months_for_late_reports(spark, sf0001, work):
    landing, root, ckpt = f"{work}/landing", f"{work}/fact", f"{work}/ckpt"
    feeders = read_raw(spark, sf0001, "feeder_master")
    land(spark, sf0001, "oms_reports", landing, True)
    jobs.start_outage_fact_stream(spark, landing, feeders, root, ckpt,
                                  max_files_per_trigger=1).awaitTermination()
    early = jobs.read_current(spark, root, "fact_monthly_outages", FACT_MONTHLY_OUTAGES)
    land(spark, sf0001, "oms_reports", landing, False)
    jobs.start_outage_fact_stream(spark, landing, feeders, root, ckpt,
                                  max_files_per_trigger=1).awaitTermination()
    final = jobs.read_current(spark, root, "fact_monthly_outages", FACT_MONTHLY_OUTAGES)
    batch = KpiMart.load(spark, sf0001).fact_monthly_outages
    same(final, batch)
    # Late reports in the second half changed months already published from the first half.
    assert early.select("month", "company_name", "region_type", "outage_events") \
        .exceptAll(final.select("month", "company_name", "region_type", "outage_events")).count() > 0


def test_kpi_mart_stream_matches_batch_mart_and_ranking(spark, sf0001, work):
    root, ckpt = f"{work}/mart", f"{work}/ckpt"
    scada_landing, oms_landing = f"{work}/scada", f"{work}/oms"
    static = KpiMart.load(spark, sf0001).raw
    land(spark, sf0001, "scada_events", scada_landing, True)
    land(spark, sf0001, "oms_reports", oms_landing, True)
    jobs.start_kpi_mart_stream(spark, scada_landing, oms_landing, static, root, ckpt,
                               max_files_per_trigger=1).awaitTermination()
    land(spark, sf0001, "scada_events", scada_landing, False)
    land(spark, sf0001, "oms_reports", oms_landing, False)
    jobs.start_kpi_mart_stream(spark, scada_landing, oms_landing, static, root, ckpt,
                               max_files_per_trigger=1).awaitTermination()
    kpi, bench = jobs.read_current_mart(spark, root)
    mart = KpiMart.load(spark, sf0001)
    same(kpi, mart.kpi_monthly_company)
    same(bench, mart.company_benchmark)


def test_replayed_micro_batch_leaves_published_files_alone(spark, sf0001, work):
    landing, root, ckpt = f"{work}/landing", f"{work}/fact", f"{work}/ckpt"
    land(spark, sf0001, "oms_reports", landing, True)
    land(spark, sf0001, "oms_reports", landing, False)

    def run():
        jobs.start_outage_fact_stream(spark, landing, read_raw(spark, sf0001, "feeder_master"), root, ckpt,
                                      max_files_per_trigger=2).awaitTermination()

    run()
    store = VersionedFolder(spark, root)
    before = store.committed()
    open_reader = jobs.read_current(spark, root, "fact_monthly_outages", FACT_MONTHLY_OUTAGES)
    # Made-up failure: the last micro-batch published its table but its progress was not saved.
    commits = Path(ckpt) / "commits"
    last = max((p for p in commits.iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    last.unlink()
    (commits / f".{last.name}.crc").unlink(missing_ok=True)
    run()
    after = store.committed()
    assert after[:len(before)] == before and len(after) == len(before) + 1
    batch = KpiMart.load(spark, sf0001).fact_monthly_outages
    same(open_reader, batch)
    same(jobs.read_current(spark, root, "fact_monthly_outages", FACT_MONTHLY_OUTAGES), batch)
