"""Data checks on the raw feeds beyond row validation.

Duplicate events, implausible customer counts, energy balances that do
not add up, malformed commercial rows, OMS/SCADA reconciliation, late
arrivals and gaps in the monthly feeds. All are joins and aggregates over
the feeds; hot keys are reduced by partial aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.functions import first_match
from gridmart.rules import VALID
from gridmart.sources.tables import conform

# ------------------------------------------------------------ duplicates


def _repeat_findings(raw: DataFrame, id_col: str, source: str) -> DataFrame:
    """``repeated_row`` and ``changed_resend`` findings of one event table.

    Stage one collapses identical rows (all columns, NULL equal to NULL) to
    one row with its multiplicity; stage two groups those distinct rows per
    id. Both stages aggregate map-side first, so an id repeated millions of
    times costs a handful of rows per task. Both findings come from one pass.
    """
    distinct_rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_id = distinct_rows.groupBy(id_col).agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct")
    )
    findings = F.array(
        F.struct(F.lit("repeated_row").alias("kind"), (F.col("_rows") - F.col("_distinct")).alias("count"),
                 (F.col("_rows") > F.col("_distinct")).alias("found")),
        F.struct(F.lit("changed_resend").alias("kind"), F.col("_distinct").alias("count"),
                 (F.col(id_col).isNotNull() & (F.col("_distinct") > 1)).alias("found")),
    )
    return (per_id.where(F.col("_rows") > 1)
            .select(F.col(id_col).alias("event_key"), F.explode(findings).alias("f")).where("f.found")
            .select(F.lit(source).alias("source"), "f.kind", "event_key", "f.count"))


def duplicate_event_check(scada_events: DataFrame, oms_reports: DataFrame) -> DataFrame:
    """Exact repeats, re-sent ids with changed values, and events reported several times."""
    multi = (
        oms_reports.where(F.col("linked_scada_event_id").isNotNull()
                          & (F.col("linked_scada_event_id") != ""))
        .groupBy("linked_scada_event_id")
        .agg(F.countDistinct("oms_report_id").alias("count"))
        .where(F.col("count") > 1)
        .select(F.lit("OMS").alias("source"), F.lit("multi_report").alias("kind"),
                F.col("linked_scada_event_id").alias("event_key"), "count")
    )
    return (
        _repeat_findings(scada_events, "scada_event_id", "SCADA")
        .unionByName(_repeat_findings(oms_reports, "oms_report_id", "OMS"))
        .unionByName(multi)
        .select("source", "kind", "event_key", F.col("count").cast("bigint"))
    )


# ------------------------------------------------------------ plausibility


def customer_count_check(oms_validated: DataFrame, feeders: DataFrame) -> DataFrame:
    """Reports claiming more customers than their feeder serves, or with a bad feeder count."""
    reports = oms_validated.where(F.col("customers_interrupted").isNotNull()).select(
        "oms_report_id", "feeder_id", "customers_interrupted"
    )
    counts = feeders.select("feeder_id", "connected_customers")
    joined = reports.join(counts, "feeder_id", "inner")
    issue = first_match(
        [
            (F.col("connected_customers").isNull(), "feeder_customers_missing"),
            (F.col("connected_customers") < 0, "feeder_customers_negative"),
            (F.col("customers_interrupted") > F.col("connected_customers"), "exceeds_connected"),
        ],
        "",
    )
    return (
        joined.withColumn("issue", issue).where(F.col("issue") != "")
        .select("oms_report_id", "feeder_id", "customers_interrupted", "connected_customers", "issue")
    )


def energy_balance_check(energy_balance: DataFrame) -> DataFrame:
    """Energy rows with missing, impossible or inconsistent values, with the first issue."""
    inj, billed, tech = (F.col("energy_injected_mwh"), F.col("energy_billed_mwh"),
                         F.col("estimated_technical_loss_mwh"))
    issue = first_match(
        [
            (inj.isNull() | billed.isNull() | tech.isNull(), "missing_value"),
            (inj <= 0, "nonpositive_injected"),
            ((billed < 0) | (tech < 0), "negative_value"),
            (billed > inj, "billed_exceeds_injected"),
            (tech > inj - billed, "technical_exceeds_total_loss"),
        ],
        "",
    )
    return (
        conform(energy_balance).withColumn("issue", issue).where(F.col("issue") != "")
        .select("month", "company_name", "feeder_id", "energy_injected_mwh", "energy_billed_mwh",
                "estimated_technical_loss_mwh", "issue")
    )


MONTH_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"


def _feed_flag(measures: list[str], over_limit: Column) -> Column:
    """First failing rule of a commercial feed row; a NULL measure is caught before any comparison."""
    cols = [F.col(c) for c in measures]
    any_null = cols[0].isNull()
    any_negative = cols[0] < 0
    for c in cols[1:]:
        any_null = any_null | c.isNull()
        any_negative = any_negative | (c < 0)
    return first_match(
        [
            (~F.coalesce(F.col("month").rlike(MONTH_PATTERN), F.lit(False)), "malformed_month"),
            (any_null, "missing_value"),
            (any_negative, "negative_value"),
            (over_limit, "ratio_above_100"),
        ],
        VALID,
    )


def commercial_feed_validation(billing_collection: DataFrame, meter_quality: DataFrame) -> DataFrame:
    """Every billing and meter row labelled with its first failing rule or ``valid``."""
    billing = conform(billing_collection)
    meter = conform(meter_quality)
    b = billing.select(
        F.lit("billing").alias("feed"), "month", "company_name", "feeder_id",
        _feed_flag(
            ["revenue_billed_egp_m", "revenue_collected_egp_m", "billing_records_count",
             "billing_error_count"],
            (F.col("revenue_collected_egp_m") > F.col("revenue_billed_egp_m"))
            | (F.col("billing_error_count") > F.col("billing_records_count")),
        ).alias("validation_flag"),
    )
    m = meter.select(
        F.lit("meter").alias("feed"), "month", "company_name", "feeder_id",
        _feed_flag(
            ["expected_meter_reads", "actual_meter_reads", "estimated_reads", "manual_corrections"],
            F.col("actual_meter_reads") > F.col("expected_meter_reads"),
        ).alias("validation_flag"),
    )
    return b.unionByName(m)


# ------------------------------------------------------------ reconciliation


def oms_scada_reconciliation(scada_raw: DataFrame, oms_raw: DataFrame,
                             scada_validated: DataFrame, oms_validated: DataFrame) -> DataFrame:
    """Per month and company: events reported or not; reports linked to known or unknown events.

    Ids are counted distinct. Link lookups go through distinct id sets, so a
    link named by many reports is looked up once.
    """
    known_ids = (scada_raw.where(F.col("scada_event_id").isNotNull())
                 .select(F.col("scada_event_id").alias("link")).distinct())
    links = (oms_raw.where(F.col("linked_scada_event_id").isNotNull())
             .select(F.col("linked_scada_event_id").alias("link")).distinct())

    events = (scada_validated.where(F.col("month").isNotNull())
              .select("month", "company_name", F.col("scada_event_id").alias("link")).distinct())
    events = events.join(links.withColumn("_reported", F.lit(True)), "link", "left")
    scada_side = events.groupBy("month", "company_name").agg(
        F.count("link").alias("scada_events"),
        F.count_if(F.col("_reported").isNotNull()).alias("reported_events"),
    )

    reports = (oms_validated.where(F.col("month").isNotNull())
               .select("month", "company_name", "oms_report_id",
                       F.col("linked_scada_event_id").alias("link")).distinct())
    # Reports without a link skip the join, in which they would all meet on one key.
    empty = F.col("link").isNull() | (F.col("link") == "")
    reports = (reports.where(~empty).join(known_ids.withColumn("_known", F.lit(True)), "link", "left")
               .unionByName(reports.where(empty).withColumn("_known", F.lit(None).cast("boolean"))))
    per_report = reports.groupBy("month", "company_name", "oms_report_id").agg(
        F.max((~empty & F.col("_known").isNotNull()).cast("int")).alias("_known_link"),
        F.max((~empty & F.col("_known").isNull()).cast("int")).alias("_unknown_link"),
        F.max(empty.cast("int")).alias("_no_link"),
    )
    has_id = F.col("oms_report_id").isNotNull()
    oms_side = per_report.groupBy("month", "company_name").agg(
        F.count("oms_report_id").alias("oms_reports"),
        F.sum(F.when(has_id, F.col("_known_link"))).alias("linked_known"),
        F.sum(F.when(has_id, F.col("_unknown_link"))).alias("linked_unknown"),
        F.sum(F.when(has_id, F.col("_no_link"))).alias("unlinked"),
    )
    out = scada_side.join(oms_side, ["month", "company_name"], "full")
    counts = ["scada_events", "reported_events", "oms_reports", "linked_known",
              "linked_unknown", "unlinked"]
    return out.select("month", "company_name",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def _arrivals(validated: DataFrame, source: str) -> DataFrame:
    return validated.where(F.col("month").isNotNull()).select(
        F.lit(source).alias("source"), "month", "company_name", "received_at",
    )


def late_arrivals_by_month(scada_validated: DataFrame, oms_validated: DataFrame) -> DataFrame:
    """Rows per source, month and company, and how many arrived after the month closed."""
    rows = _arrivals(scada_validated, "SCADA").unionByName(_arrivals(oms_validated, "OMS"))
    month_end = F.add_months(F.to_date(F.concat(F.col("month"), F.lit("-01"))), 1).cast("timestamp_ntz")
    return rows.groupBy("source", "month", "company_name").agg(
        F.count(F.lit(1)).alias("rows_total"),
        F.count_if(F.col("received_at") >= month_end).alias("rows_late"),
        F.max("received_at").alias("latest_arrival"),
    )


def validation_flag_counts(scada_validated: DataFrame, oms_validated: DataFrame) -> DataFrame:
    """Rows and rows with an id per source, month, company and validation flag."""
    def part(df: DataFrame, source: str, id_col: str) -> DataFrame:
        return df.select(F.lit(source).alias("source"), "month", "company_name",
                         "validation_flag", F.col(id_col).alias("_id"))
    rows = part(scada_validated, "SCADA", "scada_event_id").unionByName(
        part(oms_validated, "OMS", "oms_report_id"))
    return rows.groupBy("source", "month", "company_name", "validation_flag").agg(
        F.count(F.lit(1)).alias("rows"), F.count("_id").alias("rows_with_id"),
    )


# ------------------------------------------------------------ feed coverage

FEEDS = ("energy", "billing", "meter")


def feeder_month_spine(feeders: DataFrame, start_month: str = "2025-01",
                       end_month: str = "2025-12") -> DataFrame:
    """One row per feeder and calendar month in ``[start_month, end_month]``.

    The months are generated per feeder row with ``sequence``/``explode``;
    no cross join with a month table.
    """
    months = F.sequence(
        F.to_date(F.lit(f"{start_month}-01")), F.to_date(F.lit(f"{end_month}-01")),
        F.expr("INTERVAL 1 MONTH"),
    )
    labels = F.transform(months, lambda d: F.date_format(d, "yyyy-MM"))
    return feeders.select("feeder_id", F.explode(labels).alias("month"), "company_name",
                          "region_type")


def monthly_feed_gaps(feeders: DataFrame, energy_balance: DataFrame, billing_collection: DataFrame,
                      meter_quality: DataFrame, start_month: str = "2025-01",
                      end_month: str = "2025-12") -> DataFrame:
    """Spine feeder-months that a feed misses (0 rows) or repeats (more than 1 row)."""
    def counted(df: DataFrame, feed: str) -> DataFrame:
        return df.select(F.lit(feed).alias("feed"), "feeder_id", "month")

    feed_rows = (counted(energy_balance, "energy").unionByName(counted(billing_collection, "billing"))
                 .unionByName(counted(meter_quality, "meter")))
    per_key = feed_rows.groupBy("feed", "feeder_id", "month").agg(F.count(F.lit(1)).alias("row_count"))
    spine = feeder_month_spine(feeders, start_month, end_month).select(
        F.explode(F.array(*[F.lit(f) for f in FEEDS])).alias("feed"), "feeder_id", "month"
    )
    joined = spine.join(per_key, ["feed", "feeder_id", "month"], "left").withColumn(
        "row_count", F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint")
    )
    return joined.where(F.col("row_count") != 1).select(
        "feed", "feeder_id", "month",
        F.when(F.col("row_count") == 0, F.lit("missing")).otherwise(F.lit("repeated")).alias("issue"),
        "row_count",
    )


def sample_by_id(df: DataFrame, id_col: str, fraction: float = 0.72, seed: int = 7) -> DataFrame:
    """Repeatable sample of about ``fraction`` of the ids, independent of partitioning.

    A row is kept when a 64-bit hash of (seed, id) maps below ``fraction`` of
    the hash range, so rows sharing an id (and all NULL-id rows) are kept or
    dropped together and the choice never depends on row order or layout.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must be within [0, 1]")
    unit = (F.xxhash64(F.lit(int(seed)), F.col(id_col)).bitwiseAND(F.lit((1 << 53) - 1))
            / F.lit(float(1 << 53)))
    return df.where(unit < F.lit(float(fraction)))
