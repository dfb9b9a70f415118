"""What riders meet: missed runs, missed connections, routes to choose from, and where each bus was."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens.functions import clock
from transitlens.operators import departures, profile, risk
from transitlens.operators.lookups import route_names, small_side
from transitlens.operators.visits import filter_routes

# A service day ends at three in the morning, so runs past midnight keep their day.
DAY_START_SEC = 3 * 3600
TRIP = ("route_id", "trip_id")


def service_date(local_sec: Column) -> Column:
    return clock.local_date(local_sec - DAY_START_SEC)


def _polled_date() -> Column:
    return service_date(clock.local_seconds("scheduled_arrival_time"))


def unobserved_runs(polls: DataFrame, routes: Sequence[str] | None = None) -> DataFrame:
    """Trips without any poll on a service date of a day type on which they run.

    A trip is due on every service date of the feed whose day type it was seen on.
    """
    def with_type(df: DataFrame) -> DataFrame:
        return df.withColumn("day_type", clock.day_type(F.dayofweek("service_date")))

    dates = with_type(polls.select(_polled_date().alias("service_date")).distinct())
    seen = with_type(filter_routes(polls, routes).select(*TRIP, _polled_date().alias("service_date")).distinct())
    due = dates.groupBy("day_type").agg(F.collect_set("service_date").alias("dates"))  # one row for each day type
    runs = seen.groupBy(*TRIP, "day_type").agg(F.collect_set("service_date").alias("seen"))
    runs = runs.join(F.broadcast(due), "day_type")
    return runs.select(*TRIP, F.explode(F.array_except("dates", "seen")).alias("service_date"), "day_type",
                       F.size("dates").cast("bigint").alias("due_dates"),
                       F.size("seen").cast("bigint").alias("observed_dates"))


def missed_transfers(visits: DataFrame, max_wait_sec: int = 900) -> DataFrame:
    """How often the first connection to another route leaves before the rider's bus arrives.

    Visits of a stop are cut into stretches of `max_wait_sec`; a connection lies in the
    stretch of the arriving bus or in the next one.
    """
    v = visits.where(F.col("trip_headsign").isNotNull()).withColumn("at", clock.ntz_seconds(F.col("scheduled_arrival")))
    stretch = F.floor(F.col("at") / max_wait_sec)
    arriving = v.select("stop_id", F.col("route_id").alias("from_route_id"), F.col("trip_headsign").alias("from_headsign"), "at",
                        "predicted_arrival", F.explode(F.array(stretch, stretch + 1)).alias("stretch"))
    leaving = v.select("stop_id", F.col("route_id").alias("to_route_id"), stretch.alias("stretch"),
                       F.struct(F.col("at").alias("leaves"), "trip_id", "trip_headsign", "predicted_departure").alias("bus"))
    wait = F.col("bus.leaves") - F.col("at")
    first = (arriving.join(leaving, ["stop_id", "stretch"])
             .where((F.col("from_route_id") != F.col("to_route_id")) & wait.between(0, max_wait_sec))
             .groupBy("stop_id", "from_route_id", "from_headsign", "at", "to_route_id")
             .agg(F.min("bus").alias("bus"), F.first("predicted_arrival").alias("arrives")))
    known = first.where(F.col("arrives").isNotNull() & F.col("bus.predicted_departure").isNotNull())
    counts = known.groupBy("stop_id", "from_route_id", "to_route_id").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.count_if(F.col("bus.predicted_departure") < F.col("arrives")).alias("missed"))
    return counts.withColumn("missed_share", F.col("missed") / F.col("transfers"))


def stops_with_choice(visits: DataFrame) -> DataFrame:
    """(route_id, stop_id): stops of each route between which another route may carry riders as well.

    Told from the order of the stops under each headsign, so the table is as small as the
    network, however long the feed. A few stops too many are possible, none is missing.
    """
    way = ["route_id", "trip_headsign"]
    served = visits.groupBy(*way, "stop_id").agg(F.min("stop_sequence").alias("first"), F.max("stop_sequence").alias("last"))
    onward = served.select(*way, F.col("stop_id").alias("to_stop_id"), F.col("last").alias("later"))
    links = (served.join(onward, way).where("later > first and stop_id != to_stop_id")
             .select("route_id", "stop_id", "to_stop_id").distinct())
    routes = F.count(F.lit(1)).over(Window.partitionBy("stop_id", "to_stop_id"))
    return (links.withColumn("routes", routes).where("routes > 1")
            .select("route_id", F.explode(F.array("stop_id", "to_stop_id")).alias("stop_id")).distinct())


def route_alternatives(visits: DataFrame, route_labels: DataFrame) -> DataFrame:
    """Routes that link the same two stops, ranked by the ride time that nine in ten rides keep.

    Visits outside `stops_with_choice` add nothing to the result and can be left out before.
    """
    run = ["route_id", "trip_id", "trip_headsign", "day"]
    v = visits.where(F.col("predicted_arrival").isNotNull() & F.col("trip_headsign").isNotNull()).select(
        *run[:3], service_date(clock.ntz_seconds(F.col("scheduled_arrival"))).alias("day"), "stop_id", "stop_sequence",
        clock.ntz_seconds(F.col("predicted_arrival")).alias("at"))
    to = v.select(*run, F.col("stop_id").alias("to_stop_id"), F.col("stop_sequence").alias("later"),
                  F.col("at").alias("ends"))
    rides = (v.withColumnRenamed("stop_id", "from_stop_id").join(to, run)
             .where((F.col("later") > F.col("stop_sequence")) & (F.col("from_stop_id") != F.col("to_stop_id")))
             .withColumn("sec", F.col("ends") - F.col("at")))
    pair = ["from_stop_id", "to_stop_id"]
    of_route = rides.groupBy(*pair, "route_id").agg(
        F.count(F.lit(1)).alias("rides"), (F.avg("sec") / 60).alias("mean_actual_min"),
        F.expr("percentile_disc(0.9) within group (order by sec)").cast("bigint").alias("p90_actual_sec"))
    ranked = Window.partitionBy(*pair).orderBy("p90_actual_sec", "route_id")
    chosen = of_route.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(*pair))).where(F.col("n") > 1)
    chosen = chosen.withColumn("rank", F.row_number().over(ranked))
    return chosen.join(small_side(route_names(route_labels)), "route_id", "left").select(
        *pair, "route_id", "route", "rides", "mean_actual_min", "p90_actual_sec", "rank")


def run_positions_by_minute(polls: DataFrame, routes: Sequence[str] | None = None, max_gap_sec: int = 600) -> DataFrame:
    """Distance along the trip of each run at every full minute, interpolated between neighbouring polls.

    Runs are cut into stretches of an hour or more, so that a long one doesn't fill a task. Polls
    are dealt out by stretch and sorted by time once. That order serves every step: equal rows
    lie side by side, as do the polls of one moment and the points that are neighbours.
    """
    run = [*TRIP, "service_date"]
    gap, length = max_gap_sec * 1000, max(3600, 6 * max_gap_sec) * 1000
    stretch = F.floor(F.col("observed_at") / length)
    # A stretch also holds the polls soon after its end, where its last point may have its neighbour.
    held_by = F.when(F.pmod("observed_at", F.lit(length)) < gap, F.array(stretch, stretch - 1)).otherwise(F.array(stretch))
    moment = Window.partitionBy(*run, "stretch", "observed_at")
    in_moment = moment.orderBy(*[c for c in polls.columns if c not in (*TRIP, "observed_at")])
    known = filter_routes(polls, routes).where(F.col("distance_along_trip").isNotNull())
    rows = (known.withColumns({"service_date": _polled_date(), "stretch": F.explode(held_by)}).repartition(*run, "stretch")
            .select("*", F.row_number().over(in_moment).alias("number"), F.rank().over(in_moment).alias("rank")))
    distinct = rows.where(F.col("number") == F.col("rank"))  # equal rows share a rank
    points = (distinct.withColumn("here", F.avg("distance_along_trip").over(moment)).where(F.col("number") == 1)
              .select(*run, "stretch", "observed_at", "here"))
    following = F.lead(F.struct("observed_at", "here")).over(Window.partitionBy(*run, "stretch").orderBy("observed_at"))
    spans = points.withColumn("next", following).where(F.col("stretch") == stretch)
    linked = F.coalesce(F.col("next.observed_at") - F.col("observed_at") <= gap, F.lit(False))
    # Full minutes from this point on, up to but not at the next one.
    first = F.ceil(F.col("observed_at") / 60000)
    last = F.when(linked, F.ceil(F.col("next.observed_at") / 60000) - 1).otherwise(F.floor(F.col("observed_at") / 60000))
    minutes = spans.where(first <= last).withColumn("epoch_min", F.explode(F.sequence(first, last)))
    share = (F.col("epoch_min") * 60000 - F.col("observed_at")) / (F.col("next.observed_at") - F.col("observed_at"))
    distance = F.when(F.col("epoch_min") * 60000 == F.col("observed_at"), F.col("here")).otherwise(
        F.col("here") + share * (F.col("next.here") - F.col("here")))
    return minutes.select(*run, clock.seconds_to_ntz(clock.local_seconds(F.col("epoch_min") * 60000)).alias("minute"),
                          distance.alias("distance_m"))


def backtest_suggestions(runs: DataFrame, day_slots: DataFrame) -> DataFrame:
    """Suggestions from all earlier days, checked against the runs of the last service day.

    `runs` is read several times and should be a stored table.
    """
    dated = runs.withColumn("service_date", service_date(clock.ntz_seconds(F.col("scheduled_start"))))
    last = dated.agg(F.max("service_date")).first()[0]
    earlier, tested = (dated.where(F.col("service_date") < F.lit(last)), dated.where(F.col("service_date") == F.lit(last)))
    advice = departures.suggest_departures(profile.travel_time_profile(earlier, day_slots), earlier)
    advice = advice.where((F.col("day_type") == clock.day_type(F.dayofweek(F.lit(last)))) & F.col("suggested_tod").isNotNull()
                          & (F.col("grab") == 0) & (F.col("used_fallback") == 0))
    ends = tested.select("route_id", "route_direction", clock.time_of_day("scheduled_start").alias("suggested_tod"),
                         clock.time_of_day("actual_end").alias("end_tod"), F.lit(1).alias("ran"))
    late = risk.is_late(F.col("slot_tod"), F.col("end_tod"))
    found = advice.join(ends, ["route_id", "route_direction", "suggested_tod"], "left").withColumn("late", late)
    minutes = F.when(F.col("ran") == 1, risk.minutes_late(F.col("late"), F.col("slot_tod"), F.col("end_tod")))
    key = ["route_id", "route_direction", "day_type", "slot_tod", "depart_by_tod", "suggested_tod"]
    return found.groupBy(*key).agg(
        F.count("ran").alias("runs"), F.count_if((F.col("ran") == 1) & (F.col("late") == 1)).alias("late_runs"),
        F.avg(minutes).alias("mean_minutes_late"))
