"""What a day's runs take, and how punctuality changed: buses needed, periods of steady delay."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens.functions import clock
from transitlens.operators.rides import service_date

# Ship this module's Python code with the tasks that run it, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PERIODS = ("route_id string, period int, first_date date, last_date date, runs bigint, mean_deviation_sec double, "
           "change_sec double")
# Costs that differ by less than this share are equal.
COST_TOLERANCE = 1e-9


def _buses(events: DataFrame, count: str) -> Column:
    """At one end of the line, how many more buses have left than were ready, at the worst moment."""
    so_far = (Window.partitionBy("route_id", "service_date", "leaves").orderBy(f"{count}_at", "starts")
              .rowsBetween(Window.unboundedPreceding, 0))
    return F.sum(2 * F.col("starts") - 1).over(so_far)


def buses_needed(runs: DataFrame, layover_sec: int = 300) -> DataFrame:
    """(route_id, service_date, runs, buses_scheduled, buses_actual): the fewest buses that can drive a day's runs.

    A bus stays on its route and goes back and forth: after a run it can take one of the other
    direction that starts at least `layover_sec` after the end. So each direction needs as many
    new buses as it lacks at its worst moment, and the day needs the sum of both.
    """
    start = clock.ntz_seconds("scheduled_start")
    end = {"scheduled": clock.ntz_seconds("scheduled_end"),
           "actual": F.greatest(clock.ntz_seconds(F.coalesce("actual_end", "scheduled_end")), start)}
    starts = F.struct(F.col("route_direction").alias("leaves"), F.lit(1).alias("starts"),
                      start.alias("scheduled_at"), start.alias("actual_at"))
    ready = F.struct((1 - F.col("route_direction")).alias("leaves"), F.lit(0).alias("starts"),
                     *((e + layover_sec).alias(f"{name}_at") for name, e in end.items()))
    events = runs.select("route_id", service_date(start).alias("service_date"), F.inline(F.array(starts, ready)))
    lacking = events.select("route_id", "service_date", "leaves", "starts", *(_buses(events, c).alias(c) for c in end))
    most = lambda c: F.greatest(F.max(c), F.lit(0)).alias(c)
    ends = lacking.groupBy("route_id", "service_date", "leaves").agg(F.sum("starts").alias("runs"), most("scheduled"), most("actual"))
    return ends.groupBy("route_id", "service_date").agg(
        F.sum("runs").alias("runs"), F.sum("scheduled").alias("buses_scheduled"), F.sum("actual").alias("buses_actual"))


def cut_points(n: np.ndarray, total: np.ndarray, squares: np.ndarray, penalty: float) -> list[int]:
    """First positions of the periods that cost least, for days of n runs with these sums of deviations and squares.

    A period costs the squared distances from its mean, plus penalty * variance * ln(runs).
    """
    n, total, squares = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (n, total, squares))
    whole = squares[-1] - total[-1] ** 2 / n[-1]
    each = penalty * whole / n[-1] * np.log(n[-1])
    cost, periods, cut = np.zeros(len(n)), np.zeros(len(n), int), np.zeros(len(n), int)
    for end in range(1, len(n)):
        runs = n[end] - n[:end]
        own = squares[end] - squares[:end] - (total[end] - total[:end]) ** 2 / runs
        costs = cost[:end] + own + each
        least = np.flatnonzero(costs <= costs.min() + COST_TOLERANCE * whole)
        cut[end] = least[np.argmin(periods[least])]
        cost[end], periods[end] = costs[cut[end]], periods[cut[end]] + 1
    found, end = [], len(n) - 1
    while end:
        end = int(cut[end])
        found.append(end)
    return found[::-1]


def delay_periods(runs: DataFrame, penalty: float = 3.0) -> DataFrame:
    """Each route's service dates cut into periods of steady final delay; one row per period.

    Runs are first summed up by date, so what one task gets of a route is a row for each of its days.
    """
    deviation = F.col("dropoff_deviation_sec").cast("long")
    known = runs.where("dropoff_deviation_sec is not null").select(
        "route_id", service_date(clock.ntz_seconds("scheduled_start")).alias("service_date"), deviation.alias("deviation"))
    # Deviations from a whole number of seconds near the route's mean, so that sums of squares stay exact.
    usual = known.groupBy("route_id").agg(F.floor(F.sum("deviation") / F.count("*") + 0.5).alias("usual"))
    apart = F.col("deviation") - F.col("usual")
    days = known.join(usual, "route_id").groupBy("route_id", "usual", "service_date").agg(
        F.count("*").alias("n"), F.sum(apart).alias("total"), F.sum(apart * apart).alias("squares"))

    def periods(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("service_date")
        first = cut_points(*(days[c].to_numpy() for c in ("n", "total", "squares")), penalty)
        last = [*first[1:], len(days)]
        runs, total = (np.add.reduceat(days[c].to_numpy(), first) for c in ("n", "total"))
        mean = total / runs
        return pd.DataFrame({
            "route_id": days["route_id"].iloc[0], "period": np.arange(1, len(first) + 1, dtype=np.int32),
            "first_date": days["service_date"].iloc[first].to_numpy(), "last_date": days["service_date"].iloc[[e - 1 for e in last]].to_numpy(),
            "runs": runs, "mean_deviation_sec": mean + days["usual"].iloc[0], "change_sec": pd.Series(mean).diff()})

    return days.groupBy("route_id").applyInPandas(periods, PERIODS)
