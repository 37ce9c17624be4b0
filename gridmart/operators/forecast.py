"""Outages of each feeder in a coming quarter, from its own history and that of its peers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Spreads from the peers' median beyond which a feeder is a case of its own.
OWN_CASE = 4.0


def feeder_outage_forecast(feeder_outages: DataFrame, feeders: DataFrame, history: tuple[str, str] = ("2025-01", "2025-09"),
                           coming: tuple[str, str] = ("2025-10", "2025-12")) -> DataFrame:
    """Expected and actual outages of every feeder in the ``coming`` months, both ranges inclusive.

    A feeder's count is partly chance. What the counts of a company's feeders spread beyond
    chance is real difference, so each count is drawn towards the company's median by the
    share of its spread that chance explains. Feeders far off the others keep their own count.
    """
    def count_in(months: tuple[str, str]):
        return F.coalesce(F.sum(F.when(F.col("month").between(*months), F.col("outage_events"))), F.lit(0))

    def length(months: tuple[str, str]) -> int:
        (y1, m1), (y2, m2) = (map(int, m.split("-")) for m in months)
        return 12 * (y2 - y1) + m2 - m1 + 1

    keys = ["feeder_id", "company_name"]
    counts = feeder_outages.groupBy(*keys).agg(count_in(history).alias("past"), count_in(coming).alias("actual_outages"))
    rows = feeders.select(*keys).join(counts, keys, "left").na.fill(0, ["past", "actual_outages"])
    # Quartiles, so that a feeder that trips all the time does not count as the company's spread.
    low, middle, high = (F.percentile("past", F.lit(q)) for q in (0.25, 0.5, 0.75))
    peers = rows.groupBy(F.col("company_name").alias("company")).agg(
        middle.alias("usual"), F.pow((high - low) / 1.349, F.lit(2)).alias("spread"))
    past, usual, spread = F.col("past"), F.col("usual"), F.col("spread")
    real = F.coalesce(F.greatest(F.lit(0.0), F.try_divide(spread - usual, spread)), F.lit(0.0))
    far_off = F.pow(past - usual, F.lit(2)) > OWN_CASE ** 2 * F.greatest(spread, usual, F.lit(1.0))
    level = F.when(far_off, past).otherwise(usual + real * (past - usual))
    return rows.join(peers, F.col("company_name").eqNullSafe(F.col("company"))).select(
        *keys, F.col("actual_outages").cast("long").alias("actual_outages"),
        (level * (length(coming) / length(history))).alias("expected_outages"))
