"""Where the raw rows of the monthly facts end up: counted, counted repeatedly, or lost and why."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.rules import VALID
from gridmart.sources.tables import conform

KEYS = ("month", "company_name", "feeder_id")


def _report_outcomes(oms_validated: DataFrame) -> DataFrame:
    valid = F.col("validation_flag") == VALID
    return (oms_validated.groupBy(*KEYS, valid.alias("valid")).agg(F.count("*").alias("n"))
            .select(F.lit("oms").alias("source"), *KEYS, "n", F.lit(1).cast("long").alias("times"),
                    F.when(~F.col("valid"), F.lit("invalid")).alias("lost")))


def _feed_outcomes(energy: DataFrame, billing: DataFrame, meter: DataFrame) -> DataFrame:
    """Rows of each feed per feeder and month, and in how many paired results each of them is.

    A row of one feed is paired with every row of the two others, or stands alone where
    a feed has none, so the count follows from the three numbers of rows.
    """
    feeds = {"energy": energy, "billing": billing, "meter": meter}
    stacked = reduce(DataFrame.unionByName, [
        conform(feed).select(*KEYS, F.lit(name).alias("source")) for name, feed in feeds.items()])
    counts = stacked.groupBy(*KEYS).agg(*(F.count_if(F.col("source") == name).alias(name) for name in feeds))
    complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in KEYS])  # a null pairs with nothing

    def partners(name):
        return F.greatest(F.when(complete, F.col(name)), F.lit(1))

    lost = F.when(~complete | (F.col("energy") == 0), F.lit("no_energy_row"))
    each = [
        ("energy", partners("billing") * partners("meter"), F.lit(None).cast("string")),
        ("billing", F.col("energy") * partners("meter"), lost),
        ("meter", F.col("energy") * partners("billing"), lost),
    ]
    rows = F.array(*(F.struct(F.lit(name).alias("source"), F.col(name).alias("n"), times.alias("times"),
                              why.alias("lost")) for name, times, why in each))
    return (counts.select(*KEYS, F.explode(rows).alias("r")).where("r.n > 0")
            .select("r.source", *KEYS, "r.n", "r.times", "r.lost"))


def mart_row_accounting(oms_validated: DataFrame, energy: DataFrame, billing: DataFrame, meter: DataFrame,
                        feeders: DataFrame) -> DataFrame:
    """Rows of each source by month, company and outcome, and how often they enter the monthly facts.

    Everything is counted per feeder and month before it meets the feeder dimension.
    """
    known = feeders.select("feeder_id", "company_name").distinct().withColumn("known", F.lit(True))
    rows = (_report_outcomes(oms_validated).unionByName(_feed_outcomes(energy, billing, meter))
            .join(known, ["feeder_id", "company_name"], "left"))
    outcome = F.coalesce("lost", F.when(F.col("known").isNull(), F.lit("no_feeder")),
                         F.when(F.col("times") > 1, F.lit("counted_repeatedly")), F.lit("counted"))
    counted = F.col("lost").isNull() & F.col("known").isNotNull()
    return (rows.withColumn("outcome", outcome)
            .groupBy("source", "month", "company_name", "outcome")
            .agg(F.sum("n").alias("row_count"),
                 F.sum(F.when(counted, F.col("n") * F.col("times")).otherwise(0)).alias("times_counted")))
