"""CSV, JSON, partitioned Parquet and raw-table append round trips.

Inline rows and the hand-written CSV feed are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F
from gridmart.schemas import OMS_REPORTS, conformed
from gridmart.sources.append import BatchRejected, append_batch, create_table, read_table
from gridmart.sources.storage import VersionedFolder
from gridmart.sources.tables import conform, read_raw

ODD_TEXT = ["a,b", 'say "hi"', "two\nlines", " padded ", "", None, "São Velmira", "NA"]


def test_newest_version_is_found_among_many_days(spark, tmp_path):
    store = VersionedFolder(spark, str(tmp_path))
    assert store.current() is None and store.committed() == []
    day = 86_400 * 10**9
    versions = [f"{20_000 * day + i * day // 3:020d}-{i:08x}" for i in range(12)]
    for version in reversed(versions):
        store.commit(version)
    assert store.committed() == versions and store.current() == versions[-1]
    assert store.latest_before(versions[5]) == versions[4]
    (tmp_path / "_commits" / "999999").mkdir()  # made up: a run stopped before it wrote its marker
    assert store.current() == versions[-1]


def test_append_binds_by_name_and_rejects_whole_batches(spark, sf0001):
    schema = conformed(OMS_REPORTS)
    path = tempfile.mkdtemp(prefix="gridmart-append-") + "/table"
    create_table(spark, path, schema)
    raw = conform(read_raw(spark, sf0001, "oms_reports"))
    append_batch(spark, raw.select(*reversed(raw.columns)), path, schema)
    with pytest.raises(BatchRejected):
        append_batch(spark, raw.drop("feeder_id"), path, schema)
    with pytest.raises(BatchRejected):
        append_batch(spark, raw.withColumn("extra", F.lit(1)), path, schema)
    with pytest.raises(BatchRejected):
        append_batch(spark, raw.withColumn("planned_flag", F.lit("yes")), path, schema)
    with pytest.raises(BatchRejected):
        append_batch(spark, raw.withColumn("complaints_count", F.lit(2.5)), path, schema)
    fits = raw.withColumn("planned_flag", F.col("planned_flag").cast("string"))
    append_batch(spark, fits, path, schema)
    table = read_table(spark, path, schema)
    assert table.count() == 2 * raw.count()
    assert table.exceptAll(raw.unionByName(raw)).count() == 0


def test_sql_query_over_views_matches_report(spark, sf0001):
    from gridmart import queries
    via_sql = queries.sql_query(spark, sf0001)
    direct = queries.report_company_kpis(spark, sf0001)
    assert via_sql.columns == direct.columns
    assert via_sql.exceptAll(direct).count() == 0 and direct.exceptAll(via_sql).count() == 0
    named = queries.sql_query(spark, sf0001, "SELECT count(*) AS n FROM vw_company_benchmark "
                              "WHERE overall_rank <= :top", {"top": 3})
    assert named.first()["n"] >= 3


def test_headline_rounds_half_to_even(spark):
    from gridmart.operators.reports import report_headline
    from gridmart.schemas import KPI_MONTHLY_COMPANY
    # Exactly representable halves: 0.125 -> 0.12 and 0.375 -> 0.38 (2 places), 0.0625 -> 0.062 (3 places).
    rows = [dict(company_name="A", saidi_hours_per_customer=0.125, saifi_interruptions_per_customer=0.0625,
                 total_loss_pct=0.375)]
    data = [tuple(r.get(f.name) for f in KPI_MONTHLY_COMPANY.fields) for r in rows]
    got = report_headline(spark.createDataFrame(data, KPI_MONTHLY_COMPANY)).first()
    assert (got["saidi_ytd"], got["saifi_avg"], got["total_loss_pct_avg"]) == (0.12, 0.062, 0.38)
