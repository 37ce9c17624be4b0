"""Reliability and loss analyses below company level: causes, feeders and major event days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmart.functions import pct
from gridmart.rules import VALID
from gridmart.sources.tables import conform

UNATTRIBUTED = "unattributed"


def counted_reports(oms_validated: DataFrame, feeders: DataFrame) -> DataFrame:
    """The reports that the monthly outage fact counts, with the region type of their feeder."""
    dims = feeders.where(F.col("region_type").isNotNull()).select("feeder_id", "company_name", "region_type")
    return oms_validated.where(F.col("validation_flag") == VALID).join(dims, ["feeder_id", "company_name"])


def event_causes(scada_events: DataFrame) -> DataFrame:
    """One cause for each SCADA event id: the one received last, the first by code point on a tie."""
    cause = F.lower(F.trim("cause"))
    known = scada_events.select("scada_event_id", cause.alias("cause"),
                                (-F.unix_micros(F.col("received_at").cast("timestamp"))).alias("age"))
    return (known.where((F.col("cause") != "") & F.col("scada_event_id").isNotNull())
            .groupBy("scada_event_id").agg(F.min(F.struct("age", "cause"))["cause"].alias("cause")))


def cause_breakdown(oms_validated: DataFrame, scada_events: DataFrame, feeders: DataFrame,
                    base: DataFrame) -> DataFrame:
    """Outages, customer minutes and mean duration per month, company, region and cause.

    Reports are summed per month, feeder and linked event before they meet events and
    feeders. Those without a link, a known event or a cause are ``unattributed``; the ones
    without a link never enter the join with events, so they don't meet on one key.
    """
    link = F.when(F.col("linked_scada_event_id") != "", F.col("linked_scada_event_id"))
    sums = (oms_validated.where(F.col("validation_flag") == VALID)
            .groupBy("month", "company_name", "feeder_id", link.alias("scada_event_id")).agg(
                F.count("oms_report_id").alias("events"), F.count("reported_duration_min").alias("timed"),
                F.sum("reported_duration_min").alias("duration"),
                F.sum(F.col("customers_interrupted") * F.col("reported_duration_min")).alias("minutes")))
    linked = sums.where("scada_event_id IS NOT NULL").join(event_causes(scada_events), "scada_event_id", "left")
    labelled = linked.unionByName(sums.where("scada_event_id IS NULL").withColumn("cause", F.lit(None).cast("string")))
    measures = ["events", "timed", "duration", "minutes"]
    keys = ["month", "company_name", "cause"]
    per_feeder = (labelled.withColumn("cause", F.coalesce("cause", F.lit(UNATTRIBUTED))).groupBy(*keys, "feeder_id")
                  .agg(*(F.sum(m).alias(m) for m in measures)))
    dims = feeders.where(F.col("region_type").isNotNull()).select("feeder_id", "company_name", "region_type")
    totals = (per_feeder.join(dims, ["feeder_id", "company_name"]).groupBy(*keys, "region_type")
              .agg(*(F.sum(m).alias(m) for m in measures))
              .withColumn("minutes", F.coalesce("minutes", F.lit(0.0))))
    return (totals.join(base.select("company_name", "region_type", "total_customers"),
                        ["company_name", "region_type"], "left")
            .select("month", "company_name", "region_type", "cause", F.col("events").alias("outage_events"),
                    F.col("minutes").alias("customer_minutes_interrupted"),
                    F.try_divide("duration", "timed").alias("mean_duration_min"),
                    (F.try_divide("minutes", "total_customers") / 60).alias("saidi_hours_per_customer")))


#: Ranges of values that the feeders of one company are ranked in side by side.
RANK_RANGES = 200


def spread_ranks(rows: DataFrame, group: str, value: str, ranges: int = RANK_RANGES) -> DataFrame:
    """Tie-averaged rank of each distinct ``value`` of a group, ascending, as ``group``, ``value`` and ``rank``.

    Equal values are counted first. The others are dealt into ranges, which are ranked
    apart; each range starts from the number of rows in the ranges before it. So no task
    sorts a whole group. NULL values have no rank.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count("*").alias("n"))
    cuts = [i / ranges for i in range(1, ranges)]
    edges = counts.groupBy(F.col(group).alias("of_group")).agg(F.percentile_approx(value, cuts, F.lit(20 * ranges)).alias("edges"))
    placed = counts.join(edges, F.col(group).eqNullSafe(F.col("of_group"))).select(
        group, value, "n", F.coalesce(F.size(F.filter("edges", lambda e: e < F.col(value))), F.lit(0)).alias("range"))
    before = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(group, "range").agg(F.sum("n").alias("rows")).select(
        F.col(group).alias("of_group"), F.col("range").alias("of_range"), F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    in_range = Window.partitionBy(group, "range").orderBy(value)
    last = F.col("start") + F.sum("n").over(in_range)
    return (placed.join(starts, F.col(group).eqNullSafe(F.col("of_group")) & (F.col("range") == F.col("of_range")))
            .select(group, value, (last - (F.col("n") - 1) / 2).alias("rank")))


def feeder_reliability_ranking(feeder_outages: DataFrame, feeders: DataFrame) -> DataFrame:
    """Every feeder's outages and SAIDI over all months, ranked within its company, best first."""
    totals = feeder_outages.groupBy("feeder_id", "company_name").agg(
        F.sum("outage_events").alias("events"), F.sum("customer_minutes_interrupted").alias("minutes"))
    customers = F.when(F.col("connected_customers") > 0, F.col("connected_customers"))
    rows = feeders.join(totals, ["feeder_id", "company_name"], "left").select(
        "feeder_id", "company_name", "connected_customers",
        F.coalesce("events", F.lit(0)).cast("long").alias("outage_events"),
        F.coalesce("minutes", F.lit(0.0)).alias("customer_minutes_interrupted"))
    ranked = rows.withColumn("saidi_hours_ytd", F.col("customer_minutes_interrupted") / customers / 60)
    for value, name in (("saidi_hours_ytd", "saidi_rank"), ("outage_events", "outage_rank")):
        ranks = spread_ranks(ranked, "company_name", value).toDF("company", "value", name)
        same = F.col("company_name").eqNullSafe(F.col("company")) & (F.col(value) == F.col("value"))
        ranked = ranked.join(ranks, same, "left").drop("company", "value")
    return ranked


def major_event_days(oms_validated: DataFrame, feeders: DataFrame, base: DataFrame) -> DataFrame:
    """Daily SAIDI per company and region, and the days above the 2.5 beta threshold of IEEE 1366."""
    keys = ["company_name", "region_type"]
    own = (oms_validated.where(F.col("validation_flag") == VALID).groupBy("feeder_id", "company_name", "outage_date")
           .agg(F.sum(F.col("customers_interrupted") * F.col("reported_duration_min")).alias("minutes")))
    dims = feeders.where(F.col("region_type").isNotNull()).select("feeder_id", *keys)
    daily = (own.join(dims, ["feeder_id", "company_name"]).groupBy(*keys, "outage_date")
             .agg(F.sum("minutes").alias("minutes"))
             .join(base.select(*keys, "total_customers"), keys)
             .select(*keys, "outage_date", F.try_divide("minutes", "total_customers").alias("saidi_minutes"))
             .where("saidi_minutes > 0"))
    log = F.ln("saidi_minutes")
    limits = daily.groupBy(*keys).agg(F.exp(F.avg(log) + 2.5 * F.stddev_samp(log)).alias("threshold_minutes"))
    return daily.join(limits, keys).select(
        *keys, "outage_date", "saidi_minutes", "threshold_minutes",
        F.coalesce(F.col("saidi_minutes") > F.col("threshold_minutes"), F.lit(False)).alias("is_major_event"))


ENERGY_MEASURES = ["energy_injected_mwh", "energy_billed_mwh", "estimated_technical_loss_mwh"]


def usable_energy(energy_balance: DataFrame) -> DataFrame:
    """Distinct energy rows without a missing value."""
    return conform(energy_balance).dropna(subset=ENERGY_MEASURES).distinct()


def feeder_loss_profile(energy: DataFrame, billing: DataFrame, customers: DataFrame, feeders: DataFrame) -> DataFrame:
    """Energy losses, collection and smart meters of each feeder that has a complete energy row.

    Exact repeats of a feed row count once; rows with a missing value are left out.
    """
    keys = ["feeder_id", "company_name"]
    injected, billed = F.col("energy_injected_mwh"), F.col("energy_billed_mwh")
    revenues = ["revenue_billed_egp_m", "revenue_collected_egp_m"]
    used, paid = (rows.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in columns)) for rows, columns in (
        (usable_energy(energy), ENERGY_MEASURES), (conform(billing).dropna(subset=revenues).distinct(), revenues)))
    meters = (customers.distinct().where("active = 1").groupBy("feeder_id")
              .agg((F.avg((F.col("meter_type") == "Smart").cast("double")) * 100).alias("smart_meter_pct")))
    lost = injected - billed - F.col("estimated_technical_loss_mwh")
    return (feeders.select(*keys, "region_type").join(used, keys).join(paid, keys, "left")
            .join(meters, "feeder_id", "left")
            .select(*keys, "region_type", injected, billed, lost.alias("non_technical_loss_mwh"),
                    pct(injected - billed, injected).alias("total_loss_pct"),
                    pct(lost, injected).alias("non_technical_loss_pct"),
                    pct(F.col("revenue_collected_egp_m"), F.col("revenue_billed_egp_m")).alias("collection_efficiency_pct"),
                    "smart_meter_pct"))
