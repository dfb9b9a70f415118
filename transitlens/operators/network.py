"""The network behind the feed: terminals and timetable inferred from it, transfers on foot, journeys of a day."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens.functions import clock, geo
from transitlens.operators.lookups import small_side
from transitlens.operators.rides import DAY_START_SEC, TRIP, service_date
from transitlens.operators.visits import filter_routes
from transitlens.plans.storage import shared_root

MAX_WALK_M, WALK_SPEED = 400.0, 1.2


def walking_transfers(stop_places: DataFrame, max_walk_m: float = MAX_WALK_M, walk_speed: float = WALK_SPEED) -> DataFrame:
    """(from_stop_id, to_stop_id, distance_m, walk_sec): ordered pairs of stops at most `max_walk_m` apart.

    Places are points in space, sorted into cubes with edges of the longest walk. A place within
    reach lies in the same cube or one next to it, also across a pole or the 180th meridian.
    """
    places = stop_places.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)).select(
        "stop_id", "latitude", "longitude").distinct()
    lat, lon = F.radians("latitude"), F.radians("longitude")
    edge = max(max_walk_m, 1.0) * (1 + 1e-6)
    cube = lambda part: F.floor(part * geo.EARTH_RADIUS_M / edge)
    cubes = places.withColumns({"x": cube(F.cos(lat) * F.cos(lon)), "y": cube(F.cos(lat) * F.sin(lon)), "z": cube(F.sin(lat))})
    near = lambda c: F.explode(F.sequence(F.col(c) - 1, F.col(c) + 1)).alias(c)
    around = cubes.select(F.col("stop_id").alias("to_stop_id"), F.col("latitude").alias("to_latitude"),
                          F.col("longitude").alias("to_longitude"), near("x"), "y", "z")
    for c in ("y", "z"):
        around = around.select(*(near(c) if c == name else name for name in around.columns))
    pairs = cubes.join(around, ["x", "y", "z"]).where("stop_id != to_stop_id")
    distance = geo.haversine_m(F.col("latitude"), F.col("longitude"), F.col("to_latitude"), F.col("to_longitude"))
    return (pairs.groupBy(F.col("stop_id").alias("from_stop_id"), "to_stop_id").agg(F.min(distance).alias("distance_m"))
            .where(F.col("distance_m") <= max_walk_m).withColumn("walk_sec", F.col("distance_m") / walk_speed))


def infer_route_terminals(polls: DataFrame, stop_places: DataFrame, routes: Sequence[str] | None = None,
                          min_share: float = 0.05) -> DataFrame:
    """(route_id, stop_id, label, runs, share): first and last stops of at least `min_share` of a direction's runs.

    A run heads South or North as its last located stop lies south or north of its first one.
    """
    local = clock.local_seconds("scheduled_arrival_time")
    places = stop_places.groupBy("stop_id").agg(F.avg("latitude").alias("latitude"))
    calls = filter_routes(polls, routes).select(
        *TRIP, service_date(local).alias("service_date"), "scheduled_arrival_time", "stop_id").distinct()
    call = F.struct("scheduled_arrival_time", "stop_id", "latitude")
    located = F.when(F.col("latitude").isNotNull(), call)
    runs = calls.join(small_side(places), "stop_id", "left").groupBy(*TRIP, "service_date").agg(
        F.min(call)["stop_id"].alias("start"), F.max(call)["stop_id"].alias("stop"),
        (F.max(located)["latitude"] - F.min(located)["latitude"]).alias("north"))
    direction = F.when(F.col("north") < 0, "South").when(F.col("north") > 0, "North")
    ends = runs.withColumn("direction", direction).where("direction is not null").select(
        "route_id", "direction", F.inline(F.array(F.struct(F.lit("Start").alias("role"), F.col("start").alias("stop_id")),
                                                  F.struct(F.lit("Stop").alias("role"), F.col("stop").alias("stop_id")))))
    counted = ends.groupBy("route_id", "direction", "role", "stop_id").agg(F.count("*").alias("runs"))
    share = F.col("runs") / F.sum("runs").over(Window.partitionBy("route_id", "direction", "role"))
    return counted.select("route_id", "stop_id", F.concat_ws(" - ", "role", "direction").alias("label"), "runs",
                          share.alias("share")).where(F.col("share") >= min_share)


def rebuild_timetable(polls: DataFrame, routes: Sequence[str] | None = None) -> DataFrame:
    """Stop times of every trip on the service date on which most of its stops were polled, and its days.

    One row per trip and stop_sequence; times are seconds from the service date's midnight.
    """
    arrival, departure = (clock.local_seconds(c) for c in ("scheduled_arrival_time", "scheduled_departure_time"))
    rows = filter_routes(polls, routes).where("stop_sequence is not null").select(
        *TRIP, "stop_sequence", service_date(arrival).alias("service_date"), "observed_at", "stop_id",
        arrival.alias("arrival"), departure.alias("departure"))
    latest = F.min(F.struct((-F.col("observed_at")).alias("age"), "stop_id", "arrival", "departure")).alias("call")
    calls = rows.groupBy(*TRIP, "service_date", "stop_sequence").agg(latest)
    dates = calls.groupBy(*TRIP, "service_date").agg(F.collect_list(F.struct("stop_sequence", "call")).alias("calls"))
    day = F.dayofweek("service_date")
    polled = lambda kind, name: F.max((clock.day_type(day) == kind).cast("int")).alias(name)
    trips = dates.groupBy(*TRIP).agg(
        F.max_by(F.struct("service_date", "calls"), F.struct(F.size("calls"), "service_date")).alias("best"),
        polled(clock.WEEKDAY, "weekday"), polled(clock.SATURDAY, "saturday"), polled(clock.SUNDAY, "sunday"))
    midnight = F.unix_date("service_date").cast("long") * clock.SECONDS_PER_DAY
    return trips.select(*TRIP, "best.service_date", F.inline("best.calls"), "weekday", "saturday", "sunday").select(
        *TRIP, "stop_sequence", "call.stop_id", "service_date", (F.col("call.arrival") - midnight).alias("arrival_sec"),
        (F.col("call.departure") - midnight).alias("departure_sec"), "weekday", "saturday", "sunday")


# ---------------------------------------------------------------- journeys of a day

CALL = (*TRIP, "stop_sequence", "stop_id", "arrival", "departure")


def _boarded(calls: DataFrame) -> DataFrame:
    """(stop_id, departure, arrival, trip_ids): for each call of a trip the ride that arrives first.

    `onward` (arrival, trip_ids) tells how the journey ends for who gets off at a call; null if it doesn't.
    """
    trips = calls.groupBy(*TRIP).agg(F.collect_list(F.struct("stop_sequence", "stop_id", "arrival", "departure", "onward")).alias("calls"))

    def best(call: Column) -> Column:
        ahead = F.filter("calls", lambda c: (c.stop_sequence > call.stop_sequence) & (c.arrival >= call.departure) & c.onward.isNotNull())
        return F.array_min(F.transform(ahead, lambda c: c.onward))

    rides = F.transform("calls", lambda c: F.struct(c.stop_id.alias("stop_id"), c.departure.alias("departure"), best(c).alias("onward")))
    return trips.select("trip_id", F.inline(rides)).where("onward is not null").select(
        "stop_id", "departure", "onward.arrival", F.concat(F.array("trip_id"), "onward.trip_ids").alias("trip_ids"))


def _worthwhile(journeys: DataFrame, known: DataFrame | None) -> DataFrame:
    """Journeys that no other one, nor one of `known` with fewer changes, makes pointless."""
    rows = journeys.withColumn("new", F.lit(1))
    if known is not None:
        rows = rows.unionByName(known.select(journeys.columns).withColumn("new", F.lit(0)))
    later = Window.partitionBy("stop_id").orderBy(F.desc("departure"), "new", "arrival", "trip_ids").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("sooner", F.min("arrival").over(later))
    return rows.where("new = 1 and (sooner is null or arrival < sooner)").drop("new", "sooner")


def day_journeys(polls: DataFrame, walks: DataFrame, day: dt.date | None = None, destination: str | None = None) -> DataFrame:
    """(stop_id, departure, arrival, changes, trip_ids): worthwhile journeys of one day to one stop.

    From each stop a journey is worthwhile if no other leaves no earlier, arrives no later, has
    no more changes and is better in one of these. Rounds go backwards from the destination
    (the stop that most trips serve, if none is given) on `day` (default the last): each puts one ride in front of the
    journeys found before, at the same stop or after a walk (`walks`: from_stop_id, to_stop_id, walk_sec).
    """
    shared_root(polls.sparkSession)
    if day is None:
        day = polls.agg(service_date(clock.local_seconds(F.max("scheduled_arrival_time"))).alias("day")).first().day
        if day is None:
            day = dt.date(1970, 1, 1)
    begin = 1000 * ((day - dt.date(1970, 1, 1)).days * clock.SECONDS_PER_DAY + DAY_START_SEC - clock.LOCAL_OFFSET_SEC)
    rows = polls.where(F.col("scheduled_arrival_time").between(begin, begin + 1000 * clock.SECONDS_PER_DAY - 1))
    if destination is None:
        served = rows.groupBy("stop_id").agg(F.count_distinct(*TRIP).alias("n")).orderBy(F.desc("n"), "stop_id").first()
        destination = served.stop_id if served else ""
    calls = rows.where("stop_sequence is not null").select(
        *TRIP, "stop_sequence", "stop_id", clock.local_seconds("scheduled_arrival_time").alias("arrival"),
        clock.local_seconds("scheduled_departure_time").alias("departure")).distinct().checkpoint()
    there = F.when(F.col("stop_id") == destination, F.struct("arrival", F.array().cast("array<string>").alias("trip_ids")))
    found = _worthwhile(_boarded(calls.withColumn("onward", there)), None).withColumn("changes", F.lit(0)).checkpoint()
    # Where one can be after getting off, and when.
    reached = calls.select(F.struct(*CALL).alias("call"), F.col("stop_id").alias("at_stop"), F.col("arrival").cast("double").alias("at"))
    walked = calls.join(small_side(walks), F.col("stop_id") == F.col("from_stop_id")).select(
        F.struct(*CALL).alias("call"), F.col("to_stop_id").alias("at_stop"), (F.col("arrival") + F.col("walk_sec")).alias("at"))
    reached = reached.union(walked).checkpoint()
    last, changes = found, 0
    while not last.isEmpty():
        changes += 1
        onward = last.select(F.lit(None).cast(reached.schema["call"].dataType).alias("call"), F.col("stop_id").alias("at_stop"),
                             F.col("departure").cast("double").alias("at"), F.struct("arrival", "trip_ids").alias("onward"))
        both = onward.unionByName(reached.withColumn("onward", F.lit(None).cast(onward.schema["onward"].dataType)))
        # Journeys that leave at this time or later; they come first among equal times.
        leaving = Window.partitionBy("at_stop").orderBy(F.desc("at"), F.col("call").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
        best = both.withColumn("onward", F.min("onward").over(leaving)).where("call is not null")
        best = best.groupBy("call").agg(F.min("onward").alias("onward")).select("call.*", "onward")
        last = _worthwhile(_boarded(best), found).withColumn("changes", F.lit(changes)).checkpoint()
        found = found.unionByName(last)
    return found.where(F.col("stop_id") != destination).select(
        "stop_id", clock.seconds_to_ntz(F.col("departure")).alias("departure"), clock.seconds_to_ntz(F.col("arrival")).alias("arrival"),
        "changes", "trip_ids")
