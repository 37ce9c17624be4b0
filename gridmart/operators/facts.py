"""Monthly outage and commercial facts.

Both facts are pre-aggregated at feeder-month grain before they meet the
feeder dimension. Partial aggregation then absorbs hot feeders (one feeder
may carry a large share of all events) on the map side, and the join with
the dimension sees at most one row per feeder and month instead of one per
event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.functions import sum_or_zero
from gridmart.rules import VALID
from gridmart.schemas import FACT_MONTHLY_COMMERCIAL, FACT_MONTHLY_OUTAGES
from gridmart.sources.tables import conform

_OUTAGE_SUMS = ("outage_events", "interrupted_customers", "customer_minutes_interrupted",
                "planned_events", "complaints_count")


def _outage_sums(df: DataFrame, *keys: str) -> DataFrame:
    """Outage measures of valid reports, grouped by ``keys``; sums stay NULL when empty."""
    return df.groupBy(*keys).agg(
        F.count("oms_report_id").alias("outage_events"),
        F.sum("customers_interrupted").alias("interrupted_customers"),
        F.sum(F.col("customers_interrupted") * F.col("reported_duration_min"))
        .alias("customer_minutes_interrupted"),
        F.sum("planned_flag").alias("planned_events"),
        F.sum("complaints_count").alias("complaints_count"),
    )


def matched_feeder_months(oms_validated: DataFrame, feeders: DataFrame) -> DataFrame:
    """Valid reports rolled up per month and feeder, matched to the feeder dimension.

    A report matches when both its feeder_id and its company text equal a
    dimension row; unmatched reports are left out here (they still count in
    OMS validity).
    """
    valid = oms_validated.where(F.col("validation_flag") == VALID)
    per_feeder = _outage_sums(valid, "month", "company_name", "feeder_id")
    dims = feeders.select("feeder_id", "company_name", "region_type", "connected_customers")
    return per_feeder.join(dims, ["feeder_id", "company_name"], "inner")


def feeder_monthly_outages(oms_validated: DataFrame, feeders: DataFrame) -> DataFrame:
    """Per feeder and month: outage counts, customer minutes and feeder-level SAIDI."""
    m = matched_feeder_months(oms_validated, feeders)
    return m.select(
        "month",
        "feeder_id",
        "company_name",
        "connected_customers",
        "outage_events",
        F.coalesce("interrupted_customers", F.lit(0)).cast("bigint").alias("interrupted_customers"),
        F.coalesce("customer_minutes_interrupted", F.lit(0.0)).alias("customer_minutes_interrupted"),
        (F.try_divide(F.coalesce("customer_minutes_interrupted", F.lit(0.0)),
                      F.col("connected_customers")) / F.lit(60.0)).alias("feeder_saidi_hours"),
    )


def fact_monthly_outages(oms_validated: DataFrame, feeders: DataFrame,
                         base: DataFrame) -> DataFrame:
    """Monthly outage fact per company and region type.

    ``base`` is the customer base (total customers and feeder count per
    company and region). Every valid matched report counts: repeats, second
    reports of one event and planned outages included.
    """
    valid = oms_validated.where(F.col("validation_flag") == VALID)
    return fact_from_feeder_sums(_outage_sums(valid, "month", "company_name", "feeder_id"),
                                  feeders, base)


def fact_from_feeder_sums(per_feeder: DataFrame, feeders: DataFrame, base: DataFrame) -> DataFrame:
    """The outage fact from sums per month, company and feeder, which meet the feeder dimension here."""
    dims = feeders.select("feeder_id", "company_name", "region_type", "connected_customers")
    m = per_feeder.join(dims, ["feeder_id", "company_name"], "inner").where(
        F.col("region_type").isNotNull())
    monthly = m.groupBy("month", "company_name", "region_type").agg(
        F.sum("outage_events").alias("outage_events"),
        *[sum_or_zero(c).alias(c) for c in _OUTAGE_SUMS[1:]],
    )
    return (
        monthly.join(base, ["company_name", "region_type"], "left")
        .select([F.col(f.name).cast(f.dataType).alias(f.name) for f in FACT_MONTHLY_OUTAGES.fields])
    )


def oms_feeder_rollup(oms_validated: DataFrame) -> DataFrame:
    """All reports per month, company and feeder: validity counts and valid-only outage sums.

    One pass over the report table that serves both the outage fact
    (:func:`fact_monthly_outages_from_rollup`) and OMS validity
    (:func:`gridmart.operators.kpis.oms_validity_from_rollup`). It has one
    row per feeder and month, far fewer than reports, so a batch run can hold
    it while both are built. In one lazy plan both share its shuffle: the
    measures leave as a whole, so neither use prunes it to a plan of its own.
    """
    valid = F.col("validation_flag") == VALID

    def when_valid(c):
        return F.when(valid, c)

    keys = ["month", "company_name", "feeder_id"]
    rollup = oms_validated.where(F.col("month").isNotNull() & F.col("company_name").isNotNull()).groupBy(*keys).agg(
        F.count("oms_report_id").alias("oms_records"),
        F.count_if(valid).alias("valid_oms_records"),
        F.count(when_valid(F.col("oms_report_id"))).alias("outage_events"),
        F.sum(when_valid(F.col("customers_interrupted"))).alias("interrupted_customers"),
        F.sum(when_valid(F.col("customers_interrupted") * F.col("reported_duration_min")))
        .alias("customer_minutes_interrupted"),
        F.sum(when_valid(F.col("planned_flag"))).alias("planned_events"),
        F.sum(when_valid(F.col("complaints_count"))).alias("complaints_count"),
    )
    whole = F.struct(*(F.col(c) for c in rollup.columns[2:]))
    return rollup.select(*keys[:2], F.inline(F.array(whole)))


def fact_monthly_outages_from_rollup(rollup: DataFrame, feeders: DataFrame,
                                     base: DataFrame) -> DataFrame:
    """The monthly outage fact from :func:`oms_feeder_rollup` (same rows as
    :func:`fact_monthly_outages`)."""
    per_feeder = rollup.where(F.col("valid_oms_records") > 0).select(
        "month", "company_name", "feeder_id", *_OUTAGE_SUMS)
    return fact_from_feeder_sums(per_feeder, feeders, base)


_ENERGY = ("energy_injected_mwh", "energy_billed_mwh", "estimated_technical_loss_mwh")
_BILLING = ("revenue_billed_egp_m", "revenue_collected_egp_m", "billing_records_count",
            "billing_error_count")
_METER = ("expected_meter_reads", "actual_meter_reads", "estimated_reads", "manual_corrections")
_FEED_KEY = ["month", "company_name", "feeder_id"]


def _feed_totals(feed: DataFrame, measures: tuple[str, ...], tag: str) -> DataFrame:
    """Row count and per-measure sums of one monthly feed per (month, company, feeder)."""
    return conform(feed).groupBy(*_FEED_KEY).agg(
        F.count(F.lit(1)).alias(f"n_{tag}"),
        *[F.sum(c).alias(c) for c in measures],
    )


def fact_monthly_commercial(energy_balance: DataFrame, billing_collection: DataFrame,
                            meter_quality: DataFrame, feeders: DataFrame) -> DataFrame:
    """Monthly commercial fact per company and region type, driven by the energy feed.

    Each energy row pairs with every billing row of the same month, company
    and feeder (or stands alone with NULL billing measures), and each result
    pairs the same way with meter rows; repeats therefore multiply, and
    billing or meter rows without an energy row are lost.

    The pairs are never materialised. Each feed is first summed per key with
    its row count; a measure's total over all pairs of a key is its feed sum
    times the number of partner rows it meets (at least one). This is exact,
    needs one aggregate per feed, and cannot blow up on a heavily repeated key.
    """
    e = _feed_totals(energy_balance, _ENERGY, "e")
    b = _feed_totals(billing_collection, _BILLING, "b")
    m = _feed_totals(meter_quality, _METER, "m")
    joined = e.join(b, _FEED_KEY, "left").join(m, _FEED_KEY, "left")

    nb = F.greatest(F.coalesce(F.col("n_b"), F.lit(0)), F.lit(1))
    nm = F.greatest(F.coalesce(F.col("n_m"), F.lit(0)), F.lit(1))
    ne = F.col("n_e")
    scaled = joined.select(
        *_FEED_KEY,
        *[(F.col(c) * nb * nm).alias(c) for c in _ENERGY],
        *[(F.col(c) * ne * nm).alias(c) for c in _BILLING],
        *[(F.col(c) * ne * nb).alias(c) for c in _METER],
        (ne * nb * nm).alias("pairs"),
    )
    dims = feeders.select("feeder_id", "company_name", "region_type", "connected_customers")
    matched = scaled.join(dims, ["feeder_id", "company_name"], "inner").where(
        F.col("region_type").isNotNull()
    )
    monthly = matched.groupBy("month", "company_name", "region_type").agg(
        *[sum_or_zero(c).alias(c) for c in _ENERGY + _BILLING + _METER],
        sum_or_zero(F.col("connected_customers") * F.col("pairs")).alias("total_customers"),
    )
    return monthly.select(
        [F.col(f.name).cast(f.dataType).alias(f.name) for f in FACT_MONTHLY_COMMERCIAL.fields]
    )
