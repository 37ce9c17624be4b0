"""Data validity, reliability indices and the monthly KPI mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.functions import first_match, pct
from gridmart.rules import (
    DEFAULT_RULES,
    FLAG_DATA_QUALITY,
    FLAG_HIGH_LOSSES,
    FLAG_OK,
    FLAG_RELIABILITY,
    VALID,
    MartRules,
)
from gridmart.schemas import KPI_MONTHLY_COMPANY


def _validity(validated: DataFrame, id_col: str, prefix: str) -> DataFrame:
    """Records, valid records and their share per month and company.

    Records count non-NULL ids while valid records count flags (NULL ids
    included), so the share can exceed 100. Rows without a month are left
    out and never lower validity.
    """
    return (
        validated.where(F.col("month").isNotNull())
        .groupBy("month", "company_name")
        .agg(
            F.count(id_col).alias(f"{prefix}_records"),
            F.count_if(F.col("validation_flag") == VALID).alias(f"valid_{prefix}_records"),
        )
        .withColumn(f"{prefix}_validity_pct",
                    pct(F.col(f"valid_{prefix}_records"), F.col(f"{prefix}_records")))
    )


def scada_validity(scada_validated: DataFrame) -> DataFrame:
    """Share of SCADA events passing validation per month and company."""
    return _validity(scada_validated, "scada_event_id", "scada")


def oms_validity(oms_validated: DataFrame) -> DataFrame:
    """Share of OMS reports passing validation per month and company."""
    return _validity(oms_validated, "oms_report_id", "oms")


def oms_validity_from_rollup(rollup: DataFrame) -> DataFrame:
    """OMS validity from the feeder-month report rollup: :func:`oms_validity` without its rows of no company."""
    return (
        rollup.where(F.col("month").isNotNull())
        .groupBy("month", "company_name")
        .agg(F.sum("oms_records").alias("oms_records"),
             F.sum("valid_oms_records").alias("valid_oms_records"))
        .withColumn("oms_validity_pct", pct(F.col("valid_oms_records"), F.col("oms_records")))
    )


def saidi(customer_minutes: Column, customers: Column) -> Column:
    """Outage hours per connected customer."""
    return F.try_divide(customer_minutes, customers) / F.lit(60.0)


def saifi(interrupted: Column, customers: Column) -> Column:
    """Interruptions per connected customer."""
    return F.try_divide(interrupted, customers)


def caidi(saidi_hours: Column, saifi_rate: Column) -> Column:
    """Minutes per interruption; NULL unless SAIFI is positive."""
    return F.when(saifi_rate > 0, saidi_hours / saifi_rate * F.lit(60.0))


def reliability_indices(outage_fact: DataFrame) -> DataFrame:
    """SAIDI, SAIFI and CAIDI per row of the monthly outage fact."""
    s = saidi(F.col("customer_minutes_interrupted"), F.col("total_customers"))
    f = saifi(F.col("interrupted_customers"), F.col("total_customers"))
    return outage_fact.select(
        "month", "company_name", "region_type",
        s.alias("saidi_hours_per_customer"),
        f.alias("saifi_interruptions_per_customer"),
    ).withColumn(
        "caidi_minutes_per_interruption",
        caidi(F.col("saidi_hours_per_customer"), F.col("saifi_interruptions_per_customer")),
    )


def quality_score(scada_pct: Column, oms_pct: Column, completeness: Column,
                  error_rate: Column, rules: MartRules = DEFAULT_RULES) -> Column:
    """Weighted data-quality score; missing parts score 0, a missing error rate counts as 100.

    The score is not renormalised over the parts present, so it is never NULL.
    """
    accuracy = F.greatest(F.lit(100.0) - F.coalesce(error_rate, F.lit(100.0)), F.lit(0.0))
    return (
        F.coalesce(scada_pct, F.lit(0.0)) * F.lit(rules.weight_scada_validity)
        + F.coalesce(oms_pct, F.lit(0.0)) * F.lit(rules.weight_oms_validity)
        + F.coalesce(completeness, F.lit(0.0)) * F.lit(rules.weight_meter_completeness)
        + accuracy * F.lit(rules.weight_billing_accuracy)
    )


def management_flag(score: Column, saidi_hours: Column, total_loss: Column,
                    rules: MartRules = DEFAULT_RULES) -> Column:
    """First of: quality risk, reliability concern, high losses; else OK."""
    return first_match(
        [
            (score < rules.min_quality_score_pct, FLAG_DATA_QUALITY),
            (saidi_hours > rules.max_saidi_hours, FLAG_RELIABILITY),
            (total_loss > rules.max_total_loss_pct, FLAG_HIGH_LOSSES),
        ],
        FLAG_OK,
    )


PAIR_KEYS = ("month", "company_name", "region_type", "total_customers")


def pair_facts(outage_fact: DataFrame, commercial_fact: DataFrame) -> DataFrame:
    """Full outer pairing of the two facts on month, company, region and total customers.

    Each fact has exactly one row per key and no key part is ever NULL (the
    facts drop NULL groups and default customer totals to 0), so stacking
    both sides and grouping by the key pairs them exactly like a full outer
    join. Unlike a join on coalesced keys, a filter on company or month then
    flows through the grouping into both facts, down to the scans.
    """
    keys = list(PAIR_KEYS)
    o_cols = [f for f in outage_fact.schema.fields if f.name not in keys]
    c_cols = [f for f in commercial_fact.schema.fields if f.name not in keys]

    def blank(fields):
        return [F.lit(None).cast(f.dataType).alias(f.name) for f in fields]

    stacked = outage_fact.select(*keys, *[f.name for f in o_cols], *blank(c_cols)).unionByName(
        commercial_fact.select(*keys, *blank(o_cols), *[f.name for f in c_cols]))
    return stacked.groupBy(*keys).agg(*[F.max(f.name).alias(f.name) for f in o_cols + c_cols])


def kpi_monthly_company(outage_fact: DataFrame, commercial_fact: DataFrame,
                        scada_valid: DataFrame, oms_valid: DataFrame,
                        rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """The monthly KPI mart, one row per paired outage and commercial fact row.

    The facts pair on month, company, region type *and* total customers; rows
    that do not pair stay, with the other side NULL. The customer base of the
    outage fact covers all feeders while the commercial one covers only
    feeders with an energy row, so a missing energy row splits a
    company-month into two rows (the uniqueness audit reports that).

    All inputs have company x month cardinality, so every join here is small.
    """
    kpi = pair_facts(outage_fact, commercial_fact)
    kpi = (
        kpi.join(scada_valid.select("month", "company_name", "scada_validity_pct"),
                 ["month", "company_name"], "left")
        .join(oms_valid.select("month", "company_name", "oms_validity_pct"),
              ["month", "company_name"], "left")
    )
    c = F.col
    kpi = kpi.withColumns({
        "saidi_hours_per_customer": saidi(c("customer_minutes_interrupted"), c("total_customers")),
        "saifi_interruptions_per_customer": saifi(c("interrupted_customers"), c("total_customers")),
        "total_loss_pct": pct(c("energy_injected_mwh") - c("energy_billed_mwh"),
                              c("energy_injected_mwh")),
        "technical_loss_pct": pct(c("estimated_technical_loss_mwh"), c("energy_injected_mwh")),
        "collection_efficiency_pct": pct(c("revenue_collected_egp_m"), c("revenue_billed_egp_m")),
        "meter_read_completeness_pct": pct(c("actual_meter_reads"), c("expected_meter_reads")),
        "billing_error_rate_pct": pct(c("billing_error_count"), c("billing_records_count")),
    })
    kpi = kpi.withColumns({
        "caidi_minutes_per_interruption": caidi(c("saidi_hours_per_customer"),
                                                c("saifi_interruptions_per_customer")),
        "non_technical_loss_pct": c("total_loss_pct") - c("technical_loss_pct"),
        "data_quality_score_pct": quality_score(
            c("scada_validity_pct"), c("oms_validity_pct"),
            c("meter_read_completeness_pct"), c("billing_error_rate_pct"), rules),
    })
    kpi = kpi.withColumn(
        "management_flag",
        management_flag(c("data_quality_score_pct"), c("saidi_hours_per_customer"),
                        c("total_loss_pct"), rules),
    )
    return kpi.select(
        [F.col(f.name).cast(f.dataType).alias(f.name) for f in KPI_MONTHLY_COMPANY.fields]
    )
