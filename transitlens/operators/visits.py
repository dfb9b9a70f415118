"""Stop visits: the closest poll of each scheduled stop arrival, and terminal visits.

A stop arrival is polled several times while the bus approaches.  The visit
keeps the poll taken closest to the stop (least absolute number of stops
away, a missing count first, the latest poll on ties).  The window is
partitioned by the visit key, which spreads evenly even when one route holds
a large share of the feed, and Spark's group limit keeps only the leading
poll of each key before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens.functions import clock
from transitlens.operators.lookups import route_names, small_side, stop_locations, terminal_roles
from transitlens.sources.tables import POLL_FIELDS

VISIT_KEY = ("route_id", "stop_id", "trip_headsign", "scheduled_arrival_time")

VISIT_COLUMNS = (
    "route_id", "stop_id", "trip_headsign", "trip_id", "stop_sequence", "observed_at",
    "scheduled_arrival", "scheduled_departure", "predicted_arrival", "predicted_departure",
    "distance_from_stop", "number_of_stops_away", "schedule_deviation", "distance_along_trip",
    "route", "role", "direction", "latitude", "longitude",
)


def filter_routes(df: DataFrame, routes: Sequence[str] | None) -> DataFrame:
    """Keep the given routes (all when `routes` is None); pushed to the scan."""
    return df if routes is None else df.where(F.col("route_id").isin(list(routes)))


def filter_stops(df: DataFrame, stops: DataFrame | None) -> DataFrame:
    """Keep the rows of the given (route_id, stop_id), all when `stops` is None."""
    return df if stops is None else df.join(small_side(stops), ["route_id", "stop_id"], "left_semi")


def closeness_order() -> list[Column]:
    """Order of the polls of one visit, closest first, with deterministic tie-breaks."""
    others = [c for c in POLL_FIELDS if c not in VISIT_KEY and c not in ("observed_at", "number_of_stops_away")]
    order = [F.abs(F.col("number_of_stops_away")).asc_nulls_first(), F.col("observed_at").desc()]
    return order + [F.col(c).asc_nulls_first() for c in others]


def closest_polls(polls: DataFrame) -> DataFrame:
    """One poll per visit key: least |stops away| (null first), then latest observed_at.

    Remaining ties (exact repeats, or polls equal in both sort keys) are broken
    by the other columns so the result is deterministic.
    """
    w = Window.partitionBy(*VISIT_KEY).orderBy(*closeness_order())
    return (polls.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))


def impute_prediction(predicted_ms: Column, scheduled_ms: Column, deviation_sec: Column) -> Column:
    """Local prediction; a 0 prediction becomes scheduled time plus the deviation.

    A null deviation with a 0 prediction, or a null prediction, gives null.
    """
    sched_local = clock.local_seconds(scheduled_ms)
    pred_local = clock.local_seconds(predicted_ms)
    sec = F.when(predicted_ms == 0, sched_local + deviation_sec.cast("bigint")).otherwise(pred_local)
    return clock.seconds_to_ntz(sec)


def localize(polls: DataFrame) -> DataFrame:
    """Replace epoch-ms schedule and prediction columns by local timestamps."""
    dev = F.col("schedule_deviation")
    return polls.select(
        *[c for c in polls.columns if c not in (
            "scheduled_arrival_time", "scheduled_departure_time",
            "predicted_arrival_time", "predicted_departure_time")],
        clock.local_timestamp("scheduled_arrival_time").alias("scheduled_arrival"),
        clock.local_timestamp("scheduled_departure_time").alias("scheduled_departure"),
        impute_prediction(F.col("predicted_arrival_time"), F.col("scheduled_arrival_time"), dev).alias("predicted_arrival"),
        impute_prediction(F.col("predicted_departure_time"), F.col("scheduled_departure_time"), dev).alias("predicted_departure"),
    )


def label_visits(visits: DataFrame, route_labels: DataFrame, route_terminals: DataFrame,
                 stop_places: DataFrame) -> DataFrame:
    """Add route name, terminal role and direction, and stop location (left joins)."""
    names = small_side(route_names(route_labels))
    roles = small_side(terminal_roles(route_terminals))
    places = small_side(stop_locations(stop_places).select("stop_id", "latitude", "longitude"))
    return (visits
            .join(names, "route_id", "left")
            .join(roles, ["route_id", "stop_id"], "left")
            .join(places, "stop_id", "left"))


def stop_visits(polls: DataFrame, stop_places: DataFrame, route_labels: DataFrame,
                route_terminals: DataFrame, routes: Sequence[str] | None = None,
                stops: DataFrame | None = None) -> DataFrame:
    """One cleaned, labelled, local-time row per scheduled stop arrival.

    Lookups are joined after the closest poll is chosen, each reduced to one
    row per key, so they never add or remove visits. Routes and stops are part
    of the visit key and are filtered before, so that unwanted polls are not sorted.
    """
    best = closest_polls(filter_stops(filter_routes(polls, routes), stops))
    return label_visits(localize(best), route_labels, route_terminals, stop_places).select(*VISIT_COLUMNS)


POSITION_ORDER = ("trip_headsign", "direction", "trip_id", "scheduled_arrival", "stop_sequence", "stop_id")


def number_within_route(df: DataFrame, group_cols: Sequence[str], inner_cols: Sequence[str],
                        name: str = "position") -> DataFrame:
    """Number rows of each route from 1 in (group_cols, inner_cols) order, nulls first.

    A single window over a whole route would sort that route in one task.
    Instead rows are numbered inside each (route, group) and shifted by the
    row count of the route's earlier groups, taken from a small per-group
    count table; the result equals a route-wide row number.
    """
    groups = list(group_cols)
    inner = Window.partitionBy("route_id", *groups).orderBy(*[F.col(c).asc_nulls_first() for c in inner_cols])
    counts = df.groupBy("route_id", *groups).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("route_id").orderBy(*[F.col(c).asc_nulls_first() for c in groups]) \
        .rowsBetween(Window.unboundedPreceding, -1)
    keys = ["route_id", *groups]
    offsets = (counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .select(*[F.col(k).alias(f"_k_{k}") for k in keys], "_offset"))
    numbered = df.withColumn("_inner", F.row_number().over(inner))
    cond = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys]
    return (numbered.join(offsets, cond, "inner")
            .withColumn(name, (F.col("_offset") + F.col("_inner")).cast("int"))
            .drop("_offset", "_inner", *[f"_k_{k}" for k in keys]))


def endpoint_visits(visits: DataFrame) -> DataFrame:
    """Start and Stop terminal visits of each route, numbered in trip order.

    Terminal visits must lie inside the latitude extent of the route's own
    located visits; that extent contains every located visit, so the filter
    is exactly "latitude is not null" and needs no aggregate or join.
    """
    ends = visits.where(F.col("role").isin("Start", "Stop") & F.col("latitude").isNotNull())
    out = number_within_route(ends, POSITION_ORDER[:3], POSITION_ORDER[3:])
    return out.select(*VISIT_COLUMNS, "position")
