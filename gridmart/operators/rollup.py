"""KPIs over any period and area: sums of the monthly facts first, ratios afterwards."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.functions import pct
from gridmart.operators.kpis import caidi, saidi, saifi
from gridmart.rules import VALID

MONTH_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"
#: Size parameter of the duration summaries; its rank error is about 0.2 percent.
SKETCH_K = 2000

_OUTAGE = ("interrupted_customers", "customer_minutes_interrupted")
_COMMERCIAL = ("energy_injected_mwh", "energy_billed_mwh", "estimated_technical_loss_mwh", "revenue_billed_egp_m",
               "revenue_collected_egp_m")


def quarter(month: Column) -> Column:
    """``yyyy-Q1`` to ``yyyy-Q4`` of a ``yyyy-MM`` month."""
    return F.concat(F.substring(month, 1, 4), F.lit("-Q"), F.ceil(F.substring(month, 6, 2).cast("int") / 3).cast("string"))


def _pairs(names: tuple[str, str], values: dict[str, Column]) -> Column:
    return F.array(*(F.struct(F.lit(kind).alias(names[0]), value.alias(names[1])) for kind, value in values.items()))


def _areas(df: DataFrame) -> Column:
    return _pairs(("area_type", "area"), {"company": F.col("company_name"), "region": F.col("region_type"), "all": F.lit("all")})


def kpi_rollup(outage_fact: DataFrame, commercial_fact: DataFrame, base: DataFrame) -> DataFrame:
    """Reliability, loss and collection KPIs by month, quarter and overall, per company, region type and overall.

    Fact rows whose month is not exactly ``yyyy-MM`` count under the period ``all`` alone.
    """
    month = F.when(F.col("month").rlike(MONTH_PATTERN), F.col("month"))
    periods = _pairs(("period_type", "period"), {"month": month, "quarter": quarter(month), "all": F.lit("all")})
    facts = [fact.select("month", "company_name", "region_type", *measures)
             for fact, measures in ((outage_fact, _OUTAGE), (commercial_fact, _COMMERCIAL))]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), facts)
    keys = ["period_type", "period", "area_type", "area"]
    sums = (rows.select("*", F.inline(periods)).where("period IS NOT NULL").select("*", F.inline(_areas(rows)))
            .groupBy(*keys).agg(*(F.sum(c).alias(c) for c in _OUTAGE + _COMMERCIAL)))
    customers = (base.select("total_customers", F.inline(_areas(base))).groupBy("area_type", "area")
                 .agg(F.sum("total_customers").alias("total_customers")))
    c = F.col
    injected = c("energy_injected_mwh")
    return (sums.join(customers, ["area_type", "area"], "left")
            .withColumns({"saidi_hours_per_customer": saidi(c("customer_minutes_interrupted"), c("total_customers")),
                          "saifi_interruptions_per_customer": saifi(c("interrupted_customers"), c("total_customers"))})
            .select(*keys, "total_customers", *_OUTAGE, "energy_injected_mwh", "saidi_hours_per_customer",
                    "saifi_interruptions_per_customer",
                    caidi(c("saidi_hours_per_customer"), c("saifi_interruptions_per_customer"))
                    .alias("caidi_minutes_per_interruption"),
                    pct(injected - c("energy_billed_mwh"), injected).alias("total_loss_pct"),
                    (pct(injected - c("energy_billed_mwh"), injected) - pct(c("estimated_technical_loss_mwh"), injected))
                    .alias("non_technical_loss_pct"),
                    pct(c("revenue_collected_egp_m"), c("revenue_billed_egp_m")).alias("collection_efficiency_pct")))


def duration_summaries(oms_validated: DataFrame, feeders: DataFrame) -> DataFrame:
    """One mergeable summary of outage durations for each company and month, from the reports that the facts count.

    Durations are summarised for each feeder before they meet the feeder dimension, so
    that a busy feeder is one row a month there.
    """
    keys = ["month", "company_name"]
    own = oms_validated.where(F.col("validation_flag") == VALID).groupBy(*keys, "feeder_id").agg(
        F.count("*").alias("outages"), F.kll_sketch_agg_double("reported_duration_min", F.lit(SKETCH_K)).alias("durations"))
    dims = feeders.where(F.col("region_type").isNotNull()).select("feeder_id", "company_name")
    return own.join(dims, ["feeder_id", "company_name"]).groupBy(*keys).agg(
        F.sum("outages").alias("outages"), F.kll_merge_agg_double("durations", F.lit(SKETCH_K)).alias("durations"))


def restoration_time_quantiles(summaries: DataFrame) -> DataFrame:
    """Outages, and median and 95th percentile duration, per company for each month, quarter and year."""
    month = F.col("month")
    periods = F.explode(F.array(month, quarter(month), F.substring(month, 1, 4))).alias("period")
    merged = summaries.select("company_name", periods, "outages", "durations").groupBy("company_name", "period").agg(
        F.sum("outages").alias("outages"), F.kll_merge_agg_double("durations", F.lit(SKETCH_K)).alias("durations"))
    return merged.select("company_name", "period", "outages", *(
        F.kll_sketch_get_quantile_double("durations", F.lit(q)).alias(name)
        for name, q in (("median_min", 0.5), ("p95_min", 0.95))))
