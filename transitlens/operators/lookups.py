"""Lookup tables reduced to one row per key, and a size-checked broadcast.

Lookups (route names, terminal labels, stop locations) describe the network,
not the feed, so they stay small; still, their size is checked against the
optimizer's estimate before they are broadcast, and a regular shuffle join is
used beyond the limit.  Each lookup is reduced to one row per key first so a
join can never multiply feed rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest estimated size, in bytes, of a side that is broadcast to every executor.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

# Terminal labels in the order that decides which one a (route, stop) takes when it has several.
TERMINAL_LABELS = ("Start - South", "Stop - South", "Start - North", "Stop - North")


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of a DataFrame's result, in bytes."""
    stats = df._jdf.queryExecution().optimizedPlan().stats()
    return int(stats.sizeInBytes().toString())


def small_side(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Mark `df` for broadcast when its estimated size is under the limit.

    Beyond the limit the DataFrame is returned unchanged and Spark plans a
    shuffle join (adaptive execution may still broadcast it at run time once
    the real size is known).
    """
    try:
        size = estimated_bytes(df)
    except Exception:  # no JVM plan available (e.g. Spark Connect): let Spark decide
        return df
    return F.broadcast(df) if size <= limit_bytes else df


def route_names(route_labels: DataFrame) -> DataFrame:
    """(route_id, route): the public short name of each route, one row per route."""
    return route_labels.groupBy("route_id").agg(F.min("short_name").alias("route"))


def _label_rank(label: Column) -> Column:
    rank = F.lit(len(TERMINAL_LABELS) + 1)
    for i, lab in reversed(list(enumerate(TERMINAL_LABELS, start=1))):
        rank = F.when(label == lab, F.lit(i)).otherwise(rank)
    return rank


def terminal_roles(route_terminals: DataFrame) -> DataFrame:
    """(route_id, stop_id, role, direction): one terminal label per route stop.

    A stop with several labels keeps the first in `TERMINAL_LABELS` order;
    the label is split at ' - ' into role (Start / Stop) and direction.
    """
    best = (route_terminals
            .where(F.col("label").isNotNull())
            .groupBy("route_id", "stop_id")
            .agg(F.min(F.struct(_label_rank(F.col("label")).alias("rank"), F.col("label"))).alias("b"))
            .select("route_id", "stop_id", F.col("b.label").alias("label")))
    parts = F.split(F.col("label"), " - ", 2)
    return best.select(
        "route_id", "stop_id",
        parts.getItem(0).alias("role"),
        F.try_element_at(parts, F.lit(2)).alias("direction"),
    )


def stop_locations(stop_places: DataFrame) -> DataFrame:
    """(stop_id, stop_name, latitude, longitude): one location per stop.

    A stop listed more than once keeps its first located row by
    (latitude, longitude, name); rows without coordinates come last.
    """
    best = (stop_places
            .groupBy("stop_id")
            .agg(F.min(F.struct(
                F.col("latitude").isNull().alias("no_lat"),
                F.col("latitude"), F.col("longitude"), F.col("stop_name"))).alias("b")))
    return best.select("stop_id", "b.stop_name", "b.latitude", "b.longitude")
