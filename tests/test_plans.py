"""Plan shape: no Python evaluation, no cartesian products, pruned scans, pushed filters."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from gridmart import queries
from gridmart.operators import reports

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")

BATCH_QUERIES = [
    "validate_scada", "validate_oms", "fact_monthly_outages", "fact_monthly_commercial",
    "kpi_monthly_company", "company_benchmark", "report_benchmark",
     "duplicate_event_check", "customer_count_check",
    "oms_scada_reconciliation", "late_arrivals_by_month", "monthly_feed_gaps", "worst_feeders",
]


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_or_cartesian_nodes(spark, sf0001, name):
    plan = executed_plan(getattr(queries, name)(spark, sf0001))
    assert not [node for node in FORBIDDEN if node in plan]


def test_feeder_joins_read_only_needed_columns(spark, sf0001):
    plan = queries.kpi_monthly_company(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    feeder_scans = [line for line in plan.splitlines() if "feeder_master.parquet" in line]
    assert feeder_scans
    for line in feeder_scans:
        schema = re.search(r"ReadSchema: struct<([^>]*)>", line).group(1)
        assert "line_length_km" not in schema and "feeder_name" not in schema


def test_company_filter_reaches_the_scan(spark, sf0001):
    df = reports.report_losses_collection(queries.fact_monthly_commercial(spark, sf0001)
                                          .withColumn("total_loss_pct", F.lit(0.0))
                                          .withColumn("technical_loss_pct", F.lit(0.0))
                                          .withColumn("non_technical_loss_pct", F.lit(0.0))
                                          .withColumn("collection_efficiency_pct", F.lit(0.0)),
                                          "Ashcombe Vale Power")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(company,Ashcombe Vale Power)" in plan


def scans(df, feed) -> int:
    """How often the plan that ran reads a feed."""
    df.collect()
    ran = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return len([line for line in ran.splitlines() if f"{feed}.parquet" in line])


@pytest.mark.parametrize("name", ["kpi_monthly_company", "company_benchmark", "report_company_kpis"])
def test_outage_reports_are_not_scanned_again(spark, sf0001, name):
    assert scans(getattr(queries, name)(spark, sf0001), "oms_reports") == 1
