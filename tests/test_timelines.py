"""Outages on the time line, loss shifts and duration quantiles, on made-up events worked by hand or by brute force."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridmart.operators import reliability, rollup, shifts, timelines
from gridmart.plans.mart import KpiMart
from tests.builders import feeds


def trip(i, start, end, feeder="f1", minutes="30", company="A"):
    return dict(scada_event_id=i, company=company, feeder_id=feeder, event_start=start, event_end=end, duration_min=minutes)


def ts(text):
    return dt.datetime.fromisoformat(text)


def test_most_outages_at_once(spark):
    events = [trip("a", "2025-01-31 23:00:00", "2025-02-01 02:00:00"), trip("a", "2025-01-31 23:00:00", "2025-02-01 02:00:00"),
              trip("b", "2025-02-01 01:00:00", "2025-02-01 01:30:00"), trip("c", "2025-02-01 01:30:00", "2025-02-01 04:00:00"),
              trip("d", "2025-03-01 00:00:00", "2025-03-01 00:00:00"),  # ends as it starts
              trip("e", "2025-03-01 00:00:00", "2025-03-02 00:00:00", company=None)]
    rows = timelines.concurrent_outages(KpiMart(feeds(spark, scada_events=events)).scada_validated).collect()
    assert {r["company_name"]: tuple(r)[1:] for r in rows} == {
        # b ends just when c starts, so two stay open until a ends
        "A": (3, 2, ts("2025-02-01 01:00:00"), ts("2025-02-01 02:00:00")),
        None: (1, 1, ts("2025-03-01 00:00:00"), ts("2025-03-02 00:00:00"))}


def test_trips_that_follow_closely_are_one_episode(spark):
    events = [trip("a", "2025-01-31 20:00:00", "2025-02-01 03:00:00"), trip("b", "2025-01-31 21:00:00", "2025-01-31 22:00:00"),
              trip("c", "2025-02-01 04:00:00", "2025-02-01 04:10:00"),  # exactly an hour after a ended
              trip("d", "2025-02-01 05:10:01", "2025-02-01 05:20:01"),  # a second too late
              trip("e", "2025-02-01 04:00:00", "2025-02-01 04:10:00", feeder="f2")]
    rows = timelines.outage_episodes(KpiMart(feeds(spark, scada_events=events)).scada_validated).collect()
    assert sorted(map(tuple, rows)) == [
        ("f1", ts("2025-01-31 20:00:00"), ts("2025-02-01 04:10:00"), 3, 430.0),
        ("f1", ts("2025-02-01 05:10:01"), ts("2025-02-01 05:20:01"), 1, 10.0),
        ("f2", ts("2025-02-01 04:00:00"), ts("2025-02-01 04:10:00"), 1, 10.0)]


def test_unlinked_reports_find_their_event(spark):
    def report(i, day, minutes, link=None, feeder="f1"):
        return dict(oms_report_id=i, feeder_id=feeder, outage_date=day, reported_duration_min=minutes, linked_scada_event_id=link)

    events = [trip("late", "2025-01-05 09:00:00", "2025-01-05 10:00:00", minutes="50"),
              trip("night", "2025-01-04 23:00:00", "2025-01-05 01:00:00", minutes="70"),
              trip("late", "2025-01-05 09:00:00", "2025-01-05 10:00:00", minutes="500"),  # sent again with another duration
              trip("open", "2025-01-06 09:00:00", None, minutes=None), trip("away", "2025-01-05 09:00:00", None, feeder="f9")]
    reports = [report("r1", "2025-01-05", "60"), report("r2", "2025-01-05", "499", " "), report("r3", "2025-01-04", "60", ""),
               report("r4", "2025-01-06", "60"), report("r5", "2025-01-07", "60"), report("r6", "2025-01-05", "x"),
               report("r7", "2025-01-05", "60", "known"), report("r8", None, "60"), report("r1", "2025-01-05", "60")]
    mart = KpiMart(feeds(spark, scada_events=events, oms_reports=reports))
    found = timelines.outage_link_recovery(mart.oms_validated, mart.scada_validated).collect()
    assert {r["oms_report_id"]: tuple(r)[3:] for r in found} == {
        "r1": (2, "night", 10.0),  # both are ten minutes off; the earlier start wins
        "r2": (2, "late", 1.0), "r3": (1, "night", 10.0), "r4": (1, "open", None), "r5": (0, None, None),
        "r6": (2, "night", None), "r8": (0, None, None)}
    assert len(found) == 7


def test_cuts_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    series = [[], [1.0], [5.0] * 12, [5.0] * 6 + [9.0] * 6, [1.0] * 3 + [9.0] * 3 + [1.0] * 3, [5.0, 5.0, 5.0, 9.0, 9.0]]
    series += [(rng.normal(size=n) + rng.integers(0, 4, n // 4 + 1).repeat(4)[:n] * 3).tolist() for n in rng.integers(3, 13, 25)]

    def cost(values, cuts):
        edges = [0, *cuts, len(values)]
        return sum(np.square(np.array(values[a:b]) - np.mean(values[a:b])).sum() for a, b in zip(edges, edges[1:]))

    def best(values):
        options = [cuts for n in range(len(values) // 3) for cuts in combinations(range(3, len(values) - 2), n)
                   if all(b - a >= 3 for a, b in zip(cuts, cuts[1:]))]
        return list(min(options, key=lambda c: (round(cost(values, c) + 5 * len(c), 9), len(c), c), default=()))

    table = spark.createDataFrame([(i, s) for i, s in enumerate(series)], "i int, v array<double>")
    for shift in (0, 1000):
        moved = table.withColumn("v", F.transform("v", lambda x: x + shift))
        found = {r["i"]: r["cuts"] for r in moved.select("i", shifts.best_cuts("v", 5.0).alias("cuts")).collect()}
        assert found == {i: best(s) for i, s in enumerate(series)}


def test_a_theft_shows_and_a_flat_feeder_does_not(spark):
    def energy(feeder, month, loss):
        return dict(month=f"2025-{month:02d}", company="A", feeder_id=feeder, energy_injected_mwh=100.0,
                    energy_billed_mwh=100.0 - loss, estimated_technical_loss_mwh=1.0)

    rows = [energy("f1", m, 8.0 if m < 7 else 15.0) for m in range(1, 13)] + [energy("f2", m, 8.0) for m in range(1, 13)]
    mart = KpiMart(feeds(spark, feeder_master=[dict(feeder_id=f, company="A") for f in ("f1", "f2")],
                         energy_balance=[*rows, rows[0], {**rows[0], "month": "2025-3 "}]))
    found = shifts.loss_change_points(mart.raw.energy_balance, mart.feeder_lookup).collect()
    assert [tuple(r) for r in found] == [("f1", "A", "2025-07", pytest.approx(8.0), pytest.approx(15.0))]


def test_duration_quantiles_stay_within_their_error(spark):
    rng = np.random.default_rng(5)
    minutes = rng.gamma(2, 60, 9000).clip(1, 1400).round(1)
    reports = [dict(oms_report_id=str(i), company="A", feeder_id="f1", outage_date=f"2025-{1 + i % 6:02d}-03",
                    customers_interrupted="1", reported_duration_min=str(m)) for i, m in enumerate(minutes)]
    mart = KpiMart(feeds(spark, oms_reports=reports,
                         feeder_master=[dict(feeder_id="f1", company="A", region_type="Urban", connected_customers=5)]))
    rows = rollup.restoration_time_quantiles(rollup.duration_summaries(mart.oms_validated, mart.feeder_lookup)).collect()
    assert {r["period"]: r["outages"] for r in rows} == {
        "2025": 9000, "2025-Q1": 4500, "2025-Q2": 4500, **{f"2025-{m:02d}": 1500 for m in range(1, 7)}}
    for r in rows:
        own = minutes if len(r["period"]) == 4 else np.array([m for i, m in enumerate(minutes) if r["period"] in (
            f"2025-{1 + i % 6:02d}", f"2025-Q{(i % 6) // 3 + 1}")])
        for q, value in ((0.5, r["median_min"]), (0.95, r["p95_min"])):
            assert value in own and (own < value).mean() <= q + 0.01 and (own <= value).mean() >= q - 0.01


@pytest.mark.parametrize("ranges", [1, 5, 200])
def test_spread_ranks_equal_plain_ranks(spark, ranges):
    rng = np.random.default_rng(6)
    values = [("big", float(v)) for v in rng.integers(0, 60, 500)] + [("small", 1.0), ("small", None), (None, 2.0), (None, 2.0)]
    ranks = reliability.spread_ranks(spark.createDataFrame(values, "g string, v double"), "g", "v", ranges).collect()
    for r in ranks:
        own = [v for g, v in values if g == r["g"] and v is not None]
        assert r["rank"] == sum(v < r["v"] for v in own) + (sum(v == r["v"] for v in own) + 1) / 2
    assert len(ranks) == len({v for v in values if v[1] is not None})
