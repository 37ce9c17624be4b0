"""Audited refresh: publish clean marts whole, reject dirty ones and keep the previous version."""

from __future__ import annotations

import os
import tempfile

import pytest

from gridmart.plans import refresh
from gridmart.schemas import RAW_TABLES
from gridmart.sources.storage import VersionedFolder
from tests.builders import golden_feeds


def write_feeds(spark, raw, folder):
    for name in RAW_TABLES:
        getattr(raw, name).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


def test_refresh_publishes_then_rejects_dirty_input_and_keeps_previous(spark):
    base = tempfile.mkdtemp(prefix="gridmart-refresh-")
    clean, dirty, root = f"{base}/clean", f"{base}/dirty", f"{base}/mart"
    write_feeds(spark, golden_feeds(spark), clean)
    counts = {r["table_name"]: r["row_count"] for r in refresh.mart_refresh(spark, clean, root).collect()}
    assert counts == {"companies": 3, "feeders": 4, "scada_raw": 4, "oms_raw": 5,
                      "monthly_kpis": 3, "benchmark": 3}
    store = VersionedFolder(spark, root)
    first = store.current()
    assert spark.sql("SELECT count(*) FROM vw_company_benchmark").first()[0] == 3

    # A missing energy row splits a company-month: the key audit must stop the refresh.
    write_feeds(spark, golden_feeds(spark, drop_f2_energy=True), dirty)
    with pytest.raises(refresh.MartAuditError) as err:
        refresh.mart_refresh(spark, dirty, root)
    assert err.value.violations.count() >= 1
    assert store.current() == first
    assert refresh.read_published(spark, root)["kpi_monthly_company"].count() == 3

    # A second clean run publishes the same tables again.
    refresh.mart_refresh(spark, clean, root)
    second = store.current()
    assert second > first
    a, b = refresh.read_published(spark, root, first), refresh.read_published(spark, root, second)
    for name in a:
        assert a[name].exceptAll(b[name]).count() == 0 and b[name].exceptAll(a[name]).count() == 0


def test_refresh_stopped_part_way_leaves_previous_version_current(spark):
    base = tempfile.mkdtemp(prefix="gridmart-stopped-")
    clean, root = f"{base}/clean", f"{base}/mart"
    write_feeds(spark, golden_feeds(spark), clean)
    refresh.mart_refresh(spark, clean, root)
    store = VersionedFolder(spark, root)
    first = store.current()
    # A refresh that died after writing one table: a version folder without a commit marker.
    partial = store.new_version()
    spark.range(1).write.parquet(store.path(partial, "dim_company"))
    assert store.current() == first
    assert refresh.read_published(spark, root)["dim_company"].count() == 3
    refresh.mart_refresh(spark, clean, root)
    assert store.current() > partial
    assert refresh.read_published(spark, root)["kpi_monthly_company"].count() == 3


def test_every_violation_is_stored(spark, sf0001, tmp_path):
    with pytest.raises(refresh.MartAuditError) as err:
        refresh.mart_refresh(spark, sf0001, str(tmp_path))
    stored = spark.read.parquet(err.value.path)
    assert stored.count() == err.value.total > 20
    assert VersionedFolder(spark, str(tmp_path)).current() is None
