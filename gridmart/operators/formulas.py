"""The KPI formulas as SQL functions, for analysts who work at levels of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart.rules import DEFAULT_RULES, FLAG_DATA_QUALITY, FLAG_HIGH_LOSSES, FLAG_OK, FLAG_RELIABILITY, MartRules
from gridmart.sources.tables import conform


def sql_functions(rules: MartRules = DEFAULT_RULES) -> dict[str, str]:
    """Signature and body of each function; a missing part or a divisor of 0 gives NULL."""
    return {
        "saidi_hours(customer_minutes DOUBLE, customers DOUBLE) RETURNS DOUBLE": "try_divide(customer_minutes, customers) / 60",
        "saifi(interrupted_customers DOUBLE, customers DOUBLE) RETURNS DOUBLE": "try_divide(interrupted_customers, customers)",
        "caidi_minutes(saidi DOUBLE, saifi DOUBLE) RETURNS DOUBLE": "CASE WHEN saifi > 0 THEN saidi / saifi * 60 END",
        "total_loss_pct(injected DOUBLE, billed DOUBLE) RETURNS DOUBLE": "try_divide(injected - billed, injected) * 100",
        "technical_loss_pct(injected DOUBLE, technical DOUBLE) RETURNS DOUBLE": "try_divide(technical, injected) * 100",
        "non_technical_loss_pct(injected DOUBLE, billed DOUBLE, technical DOUBLE) RETURNS DOUBLE":
            "try_divide(injected - billed, injected) * 100 - try_divide(technical, injected) * 100",
        "management_flag(quality_score DOUBLE, saidi DOUBLE, total_loss DOUBLE) RETURNS STRING":
            f"CASE WHEN quality_score < {rules.min_quality_score_pct}D THEN '{FLAG_DATA_QUALITY}'"
            f" WHEN saidi > {rules.max_saidi_hours}D THEN '{FLAG_RELIABILITY}'"
            f" WHEN total_loss > {rules.max_total_loss_pct}D THEN '{FLAG_HIGH_LOSSES}' ELSE '{FLAG_OK}' END",
    }


def register_kpi_functions(spark: SparkSession, rules: MartRules = DEFAULT_RULES) -> None:
    """Make the formulas callable by name in the session's SQL. Spark puts their bodies into the plan."""
    for signature, body in sql_functions(rules).items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")


FEEDER_KPIS = """
    WITH indices AS (
      SELECT *, saidi_hours(customer_minutes_interrupted, connected_customers) AS saidi_hours_per_customer,
             saifi(interrupted_customers, connected_customers) AS saifi_interruptions_per_customer,
             total_loss_pct(injected, billed) AS total_loss_pct
      FROM {outages} LEFT JOIN {energy} USING (month, feeder_id, company_name))
    SELECT month, feeder_id, company_name, saidi_hours_per_customer, saifi_interruptions_per_customer,
           caidi_minutes(saidi_hours_per_customer, saifi_interruptions_per_customer) AS caidi_minutes_per_interruption,
           total_loss_pct, technical_loss_pct(injected, technical) AS technical_loss_pct,
           non_technical_loss_pct(injected, billed, technical) AS non_technical_loss_pct,
           management_flag(NULL, saidi_hours_per_customer, total_loss_pct) AS management_flag
    FROM indices"""


def feeder_kpis(feeder_outages: DataFrame, energy_balance: DataFrame) -> DataFrame:
    """Every KPI of each feeder and month with outages, by SQL that calls the registered functions."""
    spark = feeder_outages.sparkSession
    register_kpi_functions(spark)
    measures = {"injected": "energy_injected_mwh", "billed": "energy_billed_mwh", "technical": "estimated_technical_loss_mwh"}
    energy = conform(energy_balance).groupBy("month", "feeder_id", "company_name").agg(
        *(F.sum(column).alias(name) for name, column in measures.items()))
    return spark.sql(FEEDER_KPIS, outages=feeder_outages, energy=energy)
