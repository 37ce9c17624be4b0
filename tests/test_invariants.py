"""Invariants that hold on any input: row preservation, loss identity, rank sums, partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridmart.operators.benchmark import RANKED
from gridmart.plans.mart import KpiMart
from gridmart.sources.tables import RawFeeds
from tests.conftest import assert_same_rows


@pytest.fixture(scope="module")
def mart(spark, sf001):
    return KpiMart.load(spark, sf001)


def test_validation_keeps_every_row(mart):
    assert mart.scada_validated.count() == mart.raw.scada_events.count()
    assert mart.oms_validated.count() == mart.raw.oms_reports.count()


def test_technical_plus_non_technical_is_total_loss(mart):
    gap = mart.kpi_monthly_company.where(F.col("total_loss_pct").isNotNull()).select(
        F.max(F.abs(F.col("technical_loss_pct") + F.col("non_technical_loss_pct")
                    - F.col("total_loss_pct"))).alias("gap")).first()["gap"]
    assert gap is not None and gap < 1e-9


def test_average_ranks_sum_to_triangular_numbers(mart):
    bench = mart.company_benchmark
    for col, _ in RANKED:
        row = bench.agg(F.count(f"{col}_rank").alias("n"), F.sum(f"{col}_rank").alias("s")).first()
        assert row["s"] == pytest.approx(row["n"] * (row["n"] + 1) / 2)


def test_results_do_not_depend_on_partitioning(spark, mart):
    shuffled = RawFeeds(**{name: df.repartition(7) for name, df in mart.raw.as_dict().items()})
    again = KpiMart(shuffled)
    for name in ("kpi_monthly_company", "company_benchmark", "fact_monthly_commercial"):
        a, b = getattr(mart, name), getattr(again, name)
        assert_same_rows([tuple(r) for r in b.collect()], [tuple(r) for r in a.collect()], a.columns)
