"""Lasting shifts of a feeder's energy losses, found by cutting its monthly losses into level runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.functions import pct
from gridmart.operators.reliability import usable_energy
from gridmart.operators.rollup import MONTH_PATTERN

SHORTEST_RUN = 3


def best_cuts(values: str, penalty: float, shortest: int = SHORTEST_RUN) -> Column:
    """The places at which cutting the array column ``values`` into runs costs least.

    A run costs the squared differences from its mean, and a cut costs ``penalty``. The
    best way to cut each longer beginning of the array follows from those of the shorter
    ones. Equal costs go to fewer cuts, then to the earlier first differing cut.
    """
    def run_cost(start: str, end: str) -> str:  # values after place start, up to place end
        total = f"(sums[{end}].s - sums[{start}].s)"
        return f"greatest(0D, sums[{end}].q - sums[{start}].q - {total} * {total} / ({end} - {start}))"

    choice = f"""named_struct(
        'cost', round(best[j].cost + {run_cost('j', 'i')} + if(j = 0, 0D, {float(penalty)}D), 9),
        'n', best[j].n + if(j = 0, 0, 1),
        'cuts', if(j = 0, best[j].cuts, concat(best[j].cuts, array(j))))"""
    nothing = "named_struct('cost', 0D, 'n', 0, 'cuts', cast(array() AS array<int>))"
    middle = f"aggregate({values}, 0D, (a, x) -> a + x, a -> a / greatest(size({values}), 1))"
    return F.expr(f"""
        element_at(transform(array(
            aggregate(transform({values}, x -> x - {middle}), array(named_struct('s', 0D, 'q', 0D)),
                (a, x) -> concat(a, array(named_struct('s', element_at(a, -1).s + x, 'q', element_at(a, -1).q + x * x))))),
        sums -> aggregate(sequence(1, greatest(size({values}), 1)), array({nothing}),
            (best, i) -> concat(best, array(if(i < {shortest}, {nothing}, array_min(transform(
                filter(sequence(0, greatest(i - {shortest}, 0)), j -> j = 0 OR j >= {shortest}), j -> {choice}))))),
            best -> element_at(best, -1).cuts)), 1)""")


def loss_change_points(energy_balance: DataFrame, feeders: DataFrame, penalty: float = 5.0) -> DataFrame:
    """Months from which on a feeder's total loss runs at another level, with the means before and after."""
    keys = ["feeder_id", "company_name"]
    injected, billed = F.col("energy_injected_mwh"), F.col("energy_billed_mwh")
    monthly = (usable_energy(energy_balance).where(F.col("month").rlike(MONTH_PATTERN)).groupBy(*keys, "month")
               .agg(F.sum(injected).alias("energy_injected_mwh"), F.sum(billed).alias("energy_billed_mwh"))
               .where(injected > 0).select(*keys, F.struct("month", pct(injected - billed, injected).alias("loss")).alias("m")))
    series = (monthly.groupBy(*keys).agg(F.array_sort(F.collect_list("m")).alias("months"))  # one entry a month
              .withColumn("losses", F.col("months.loss")).withColumn("cuts", best_cuts("losses", penalty))
              .where(F.size("cuts") > 0))
    edges = F.concat(F.array(F.lit(0)), "cuts", F.array(F.size("losses")))

    def mean(start: Column, end: Column) -> Column:
        run = F.slice("losses", start + 1, end - start)
        return F.aggregate(run, F.lit(0.0), lambda a, x: a + x) / (end - start)

    found = series.withColumn("edges", edges).select(*keys, "months", "losses", "edges", F.posexplode("cuts").alias("i", "cut"))
    shifts = found.select(*keys, F.col("months")[F.col("cut")]["month"].alias("change_month"),
                          mean(F.col("edges")[F.col("i")], F.col("cut")).alias("loss_before_pct"),
                          mean(F.col("cut"), F.col("edges")[F.col("i") + 2]).alias("loss_after_pct"))
    return shifts.join(feeders.select(*keys), keys).select(*keys, "change_month", "loss_before_pct", "loss_after_pct")
