"""Small tables built by the tests.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from transitlens.sources.tables import POLL_SCHEMA, SCHEMAS

# Local clock is UTC-7: local wall time t is epoch (t + 7 h).
_LOCAL = dt.timezone(dt.timedelta(hours=-7))


def local_ms(text: str) -> int:
    """Epoch ms of a local wall-clock time 'YYYY-MM-DD HH:MM:SS'."""
    return int(dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=_LOCAL).timestamp() * 1000)


POLL_DEFAULTS = dict(observed_at=0, trip_id="t1", trip_headsign="North End", route_id="r1", stop_id="s1",
                     stop_sequence=1, scheduled_arrival_time=0, scheduled_departure_time=None,
                     predicted_arrival_time=0, predicted_departure_time=0, distance_from_stop=0.0,
                     number_of_stops_away=0, schedule_deviation=0, distance_along_trip=0.0)


def polls(spark, rows):
    """Poll rows from dicts; missing fields take defaults (departure = arrival)."""
    full = []
    for r in rows:
        d = dict(POLL_DEFAULTS, **r)
        if "scheduled_departure_time" not in r:
            d["scheduled_departure_time"] = d["scheduled_arrival_time"]
        full.append(tuple(d[f.name] for f in POLL_SCHEMA.fields))
    return spark.createDataFrame(full, POLL_SCHEMA)


def table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def lookups(spark, terminals=(), places=None, labels=(("r1", "7", "Route seven"),)):
    """(stop_places, route_labels, route_terminals) for test rows."""
    if places is None:
        places = [("s1", "Stop 1", 47.6, -122.3), ("s2", "Stop 2", 47.7, -122.3), ("s3", "Stop 3", 47.8, -122.3)]
    return (table(spark, "stop_places", list(places)), table(spark, "route_labels", list(labels)),
            table(spark, "route_terminals", list(terminals)))


def day_slots(spark):
    rows = []
    for i in range(48):
        tod = i * 1800
        rows.append((tod, (tod // 3600) * 100 + (tod % 3600) // 60, (tod - 3600) % 86400, (tod + 3600) % 86400))
    return table(spark, "day_slots", rows)


def tod(hhmm: str) -> int:
    h, m = hhmm.split(":")
    return int(h) * 3600 + int(m) * 60


TRIP_SCHEMA = ("route_id string, trip_headsign string, trip_id string, route_direction int, start_stop_id string, "
               "scheduled_start string, actual_start string, scheduled_end string, actual_end string")


def trips(spark, rows):
    """Runs from (route, headsign, trip, direction, start stop, sched start, actual start, sched end, actual end)."""
    df = spark.createDataFrame(rows, TRIP_SCHEMA)
    for c in ("scheduled_start", "actual_start", "scheduled_end", "actual_end"):
        df = df.withColumn(c, F.col(c).cast("timestamp_ntz"))
    return (df.withColumn("scheduled_min", F.timestamp_diff("SECOND", "scheduled_start", "scheduled_end") / 60.0)
            .withColumn("actual_min", F.timestamp_diff("SECOND", "actual_start", "actual_end") / 60.0)
            .withColumn("day_of_week", F.dayofweek("scheduled_start"))
            .withColumn("day_type", F.when(F.col("day_of_week") == 1, "Sunday")
                        .when(F.col("day_of_week") == 7, "Saturday").otherwise("Weekday")))
