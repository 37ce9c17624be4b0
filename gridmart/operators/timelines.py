"""SCADA events on the time line: outages open at once, episodes of trips, and events behind unlinked reports.

A company or a busy feeder can hold a large share of all events, so no running total
goes over a whole one in a single task. Running totals are taken within days, and each
day starts from what a small table with one row a day hands on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmart.rules import VALID


def timed_outages(scada_validated: DataFrame, *names: str) -> DataFrame:
    """Distinct outages of valid SCADA events that end after they start; re-sent events count once."""
    usable = (F.col("validation_flag") == VALID) & (F.col("event_end") > F.col("event_start"))
    return scada_validated.where(usable).select("scada_event_id", *names, "event_start", "event_end").distinct()


def concurrent_outages(scada_validated: DataFrame) -> DataFrame:
    """Each company's largest number of outages open at one time, and when that number was first reached and left.

    An outage is open from its start up to its end, without the end itself.
    """
    edges = F.array(F.struct(F.col("event_start").alias("at"), F.lit(1).alias("step")),
                    F.struct(F.col("event_end").alias("at"), F.lit(-1).alias("step")))
    changes = (timed_outages(scada_validated, "company_name", "feeder_id")
               .select("company_name", F.inline(edges)).groupBy("company_name", "at")
               .agg(F.sum("step").alias("change"), F.count_if(F.col("step") > 0).alias("started"))
               .withColumn("day", F.to_date("at")))
    days = changes.groupBy("company_name", "day").agg(F.sum("change").alias("net"))
    earlier = Window.partitionBy("company_name").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(F.col("company_name").alias("company"), F.col("day").alias("on"),
                       F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("open_before"))
    so_far = Window.partitionBy("company_name", "day").orderBy("at")
    same_day = F.col("company_name").eqNullSafe(F.col("company")) & (F.col("day") == F.col("on"))
    levels = changes.join(days, same_day).withColumn("open", F.col("open_before") + F.sum("change").over(so_far))
    peaks = levels.groupBy("company_name").agg(
        F.sum("started").alias("outages"), F.max(F.struct("open", -F.unix_micros(F.col("at").cast("timestamp")), "at")).alias("peak"))
    peaks = peaks.select(F.col("company_name").alias("company"), "outages", F.col("peak.open").alias("peak_open"),
                         F.col("peak.at").alias("peak_start"))
    later = (F.col("company_name").eqNullSafe(F.col("company")) & (F.col("at") > F.col("peak_start")) & (F.col("change") != 0))
    return (changes.join(peaks, later).groupBy("company_name", "outages", "peak_open", "peak_start")
            .agg(F.min("at").alias("peak_end")))


def outage_episodes(scada_validated: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Trips of a feeder that start at most ``gap_minutes`` after all earlier ones ended, merged into episodes."""
    trips = timed_outages(scada_validated, "feeder_id").withColumn("day", F.to_date("event_start"))
    last_ends = trips.groupBy("feeder_id", "day").agg(F.max("event_end").alias("last_end"))
    earlier = Window.partitionBy("feeder_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    last_ends = last_ends.select("feeder_id", "day", F.max("last_end").over(earlier).alias("ended_before"))
    in_day = Window.partitionBy("feeder_id", "day").orderBy("event_start", "event_end")
    ended = F.greatest("ended_before", F.max("event_end").over(in_day.rowsBetween(Window.unboundedPreceding, -1)))
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    opens = F.col("ended").isNull() | (F.col("event_start") > F.col("ended") + gap)
    minutes = _minutes(F.greatest("event_start", "ended"), F.col("event_end"))
    own_start = F.last(F.when(opens, F.col("event_start")), ignorenulls=True).over(in_day)
    stretches = (trips.join(last_ends, ["feeder_id", "day"]).withColumn("ended", ended)
                 .select("feeder_id", "day", "event_end", minutes.alias("minutes"), own_start.alias("start"))
                 .groupBy("feeder_id", "day", "start")
                 .agg(F.max("event_end").alias("end"), F.count("*").alias("trips"), F.sum("minutes").alias("minutes")))
    # A day's first trips may belong to an episode that an earlier day opened.
    over_days = Window.partitionBy("feeder_id").orderBy("day", F.col("start").asc_nulls_first())
    return (stretches.withColumn("episode_start", F.last("start", ignorenulls=True).over(over_days))
            .groupBy("feeder_id", "episode_start")
            .agg(F.max("end").alias("episode_end"), F.sum("trips").alias("trips"),
                 F.sum("minutes").alias("minutes_interrupted")))


def _minutes(start: Column, end: Column) -> Column:
    """Minutes from ``start`` to ``end``, 0 if it ended before."""
    micros = F.unix_micros(end.cast("timestamp")) - F.unix_micros(start.cast("timestamp"))
    return F.greatest(micros, F.lit(0)) / F.lit(60e6)


def outage_link_recovery(oms_validated: DataFrame, scada_validated: DataFrame) -> DataFrame:
    """For each report without a link, the event of its feeder and day whose duration comes nearest.

    Reports and events of a feeder and day are lined up by duration, so that a report
    only looks at the events next to it on either side, however many the day has.
    Events with equal durations are first reduced to the one that would be chosen.
    """
    unlinked = F.coalesce(F.trim("linked_scada_event_id"), F.lit("")) == ""
    reports = oms_validated.where(unlinked).select(
        "oms_report_id", "feeder_id", "outage_date", F.col("reported_duration_min").alias("minutes")).distinct()
    last_day = F.greatest(F.to_date("event_start"), F.to_date("event_end"))
    events = (scada_validated.where("scada_event_id IS NOT NULL AND event_start IS NOT NULL AND feeder_id IS NOT NULL")
              .select("feeder_id", F.explode(F.sequence(F.to_date("event_start"), last_day)).alias("outage_date"),
                      F.col("duration_min").alias("minutes"), "event_start", "scada_event_id"))
    key = ["feeder_id", "outage_date"]
    choice = F.struct("event_start", "scada_event_id")
    by_id = events.groupBy(*key, "minutes", "scada_event_id").agg(F.min("event_start").alias("event_start"))
    totals = by_id.groupBy(*key).agg(F.count_distinct("scada_event_id").alias("candidate_events"),
                                     F.min(choice).alias("first_event"))
    events = by_id.groupBy(*key, "minutes").agg(F.min(choice).alias("event")).where("minutes IS NOT NULL")
    placed = reports.where("outage_date IS NOT NULL AND minutes IS NOT NULL")
    lined_up = events.withColumns({"oms_report_id": F.lit(None).cast("string")}).unionByName(
        placed.join(totals.select(*key), key, "left_semi"), allowMissingColumns=True)
    at = F.when(F.col("event").isNotNull(), F.struct("minutes", "event"))
    by_duration = Window.partitionBy(*key)
    below = F.last(at, ignorenulls=True).over(by_duration.orderBy("minutes"))
    above = F.last(at, ignorenulls=True).over(by_duration.orderBy(F.desc("minutes")))

    def gap(side: str) -> Column:
        return F.when(F.col(side).isNotNull(), F.struct(
            F.abs(F.col(f"{side}.minutes") - F.col("minutes")).alias("gap"), F.col(f"{side}.event").alias("event")))

    nearest = (lined_up.withColumns({"below": below, "above": above}).where("oms_report_id IS NOT NULL")
               .select("oms_report_id", F.least(gap("below"), gap("above")).alias("nearest")))
    return (reports.join(totals, key, "left").join(nearest, "oms_report_id", "left").select(
        "oms_report_id", "feeder_id", "outage_date",
        F.coalesce("candidate_events", F.lit(0)).cast("long").alias("candidate_events"),
        F.coalesce("nearest.event.scada_event_id", "first_event.scada_event_id").alias("scada_event_id"),
        F.col("nearest.gap").alias("duration_gap_min")))
