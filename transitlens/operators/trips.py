"""Runs: a Start terminal visit directly followed by a Stop visit of the same trip.

Terminal visits are ordered within (route, headsign, direction, trip id) by
scheduled arrival; a Start and the next visit, when that is a Stop, form one
run.  Service dates are not compared, so a lone Start can pair with a later
day's lone Stop of the same trip id.  The window
is keyed by trip id, not by route, so a busy route is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlens.functions import clock

TRIP_COLUMNS = (
    "route_id", "route", "trip_headsign", "trip_id", "route_direction", "start_stop_id", "end_stop_id",
    "scheduled_start", "actual_start", "scheduled_end", "actual_end",
    "pickup_deviation_sec", "dropoff_deviation_sec", "scheduled_min", "actual_min",
    "day_type", "day_of_week", "day_name",
)
TRIP_KEY = ("route_id", "trip_id", "trip_headsign", "route_direction", "start_stop_id", "scheduled_start")


def direction_code(direction):
    """0 for South, 1 for any other direction (North)."""
    return F.when(direction == "South", F.lit(0)).otherwise(F.lit(1))


def minutes_between(start, end):
    """Signed minutes from start to end (double); null if either is null."""
    return F.timestamp_diff("SECOND", start, end) / 60.0


def pair_trips(endpoints: DataFrame) -> DataFrame:
    """Pair Start and Stop visits into runs with durations, deviations and day type.

    `endpoints` are terminal visits (role Start or Stop); rows with a null
    headsign, direction or trip id never pair.
    """
    keyed = endpoints.where(F.col("trip_headsign").isNotNull() & F.col("direction").isNotNull()
                            & F.col("trip_id").isNotNull())
    w = (Window.partitionBy("route_id", "trip_headsign", "direction", "trip_id")
         .orderBy(F.col("scheduled_arrival").asc_nulls_first(), F.col("stop_sequence").asc_nulls_first(),
                  F.col("stop_id").asc_nulls_first()))
    nxt = F.lead(F.struct("role", "stop_id", "scheduled_arrival", "predicted_arrival",
                          "schedule_deviation")).over(w)
    paired = (keyed.select("route_id", "route", "trip_headsign", "trip_id", "direction", "role", "stop_id",
                           "scheduled_arrival", "predicted_arrival", "schedule_deviation", nxt.alias("nx"))
              .where((F.col("role") == "Start") & (F.col("nx.role") == "Stop")))
    return paired.select(
        "route_id", "route", "trip_headsign", "trip_id",
        direction_code(F.col("direction")).alias("route_direction"),
        F.col("stop_id").alias("start_stop_id"),
        F.col("nx.stop_id").alias("end_stop_id"),
        F.col("scheduled_arrival").alias("scheduled_start"),
        F.col("predicted_arrival").alias("actual_start"),
        F.col("nx.scheduled_arrival").alias("scheduled_end"),
        F.col("nx.predicted_arrival").alias("actual_end"),
        F.col("schedule_deviation").alias("pickup_deviation_sec"),
        F.col("nx.schedule_deviation").alias("dropoff_deviation_sec"),
        minutes_between(F.col("scheduled_arrival"), F.col("nx.scheduled_arrival")).alias("scheduled_min"),
        minutes_between(F.col("predicted_arrival"), F.col("nx.predicted_arrival")).alias("actual_min"),
        clock.day_type(F.dayofweek("scheduled_arrival")).alias("day_type"),
        F.dayofweek("scheduled_arrival").alias("day_of_week"),
        clock.day_name(F.col("scheduled_arrival")).alias("day_name"),
    )


def route_trips(visits: DataFrame) -> DataFrame:
    """Runs of every route from its stop visits (located Start and Stop visits)."""
    ends = visits.where(F.col("role").isin("Start", "Stop") & F.col("latitude").isNotNull())
    return pair_trips(ends)
