"""Graph jobs over the stop network: connected components and earliest arrival.

Both are iterative: each round is a handful of joins and aggregates over
the edge (or connection) table, and the table of each round is checkpointed
to the session's checkpoint folder so lineage stays short and a lost
executor costs only the current round.  Spark's driver only reads one count per
round to decide whether to stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ROUNDS = 200


def _undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every edge between distinct nodes, as (u, v)."""
    e = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    return e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).where(F.col("u") != F.col("v"))


def _large_star(edges: DataFrame) -> DataFrame:
    adj = _undirected(edges).distinct()
    low = adj.groupBy("u").agg(F.min("v").alias("_m"))
    low = low.withColumn("_m", F.least(F.col("_m"), F.col("u")))
    return (adj.join(low, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("a"), F.col("_m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    adj = _undirected(edges).where(F.col("v") < F.col("u")).distinct()
    low = adj.groupBy("u").agg(F.min("v").alias("_m"))
    to_min = adj.join(low, "u").where(F.col("v") != F.col("_m")).select(F.col("v").alias("a"), F.col("_m").alias("b"))
    self_to_min = low.select(F.col("u").alias("a"), F.col("_m").alias("b"))
    return to_min.unionByName(self_to_min).distinct()


def _differs(old: DataFrame, new: DataFrame) -> bool:
    """Whether two distinct edge sets differ: an edge in both has tag sum 3 (one aggregate, combined map-side)."""
    tagged = old.select("a", "b", F.lit(1).alias("_s")).unionByName(new.select("a", "b", F.lit(2).alias("_s")))
    return tagged.groupBy("a", "b").agg(F.sum("_s").alias("_s")).where(F.col("_s") != 3).limit(1).count() > 0


def connected_components(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(node, component, component_size): component is the least node of its connected component.

    `edges` has columns (a, b), read as undirected.  Alternating large-star
    and small-star rounds (Kiveris et al., 2014) turn every component into a
    star around its least node in O(log^2 n) rounds.
    """
    from transitlens.plans.storage import shared_root
    shared_root(edges.sparkSession)
    nodes = edges.select(F.col("a").alias("node")).unionByName(edges.select(F.col("b").alias("node"))).distinct()
    current = edges.select("a", "b").where(F.col("a") != F.col("b")).distinct().checkpoint()
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(current)).checkpoint()
        changed = _differs(current, nxt)
        current = nxt
        if not changed:
            break
    else:
        raise RuntimeError("components did not converge")
    label = current.groupBy("a").agg(F.min("b").alias("_c"))
    out = nodes.join(label, nodes["node"] == label["a"], "left").select(
        "node", F.coalesce(F.col("_c"), F.col("node")).alias("component"))
    sizes = out.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return out.join(sizes, "component").select("node", "component", "component_size")


# ---------------------------------------------------------------- earliest arrival

def trip_connections(segment_pairs: DataFrame) -> DataFrame:
    """Connections (one ride between consecutive stops) with their trip chain and position.

    A chain is a run of connections of one trip where each starts at the
    visit where the previous one ended; riding on along a chain needs no
    transfer.  Times are local epoch seconds.
    """
    from pyspark.sql import Window
    from transitlens.functions import clock
    c = (segment_pairs.where(F.col("from_predicted").isNotNull() & F.col("to_predicted").isNotNull())
         .select("route_id", "trip_id", "trip_headsign", "from_stop_id", "to_stop_id", "from_scheduled",
                 "to_scheduled",
                 clock.ntz_seconds(F.col("from_predicted")).alias("dep"),
                 clock.ntz_seconds(F.col("to_predicted")).alias("arr")))
    w = Window.partitionBy("route_id", "trip_id", "trip_headsign").orderBy("from_scheduled", "to_scheduled",
                                                                         "from_stop_id", "to_stop_id")
    prev = F.lag(F.struct("to_stop_id", "to_scheduled")).over(w)
    starts = F.when(prev.isNull() | (prev.getField("to_stop_id") != F.col("from_stop_id"))
                    | (prev.getField("to_scheduled") != F.col("from_scheduled")), 1).otherwise(0)
    c = c.withColumn("_start", starts).withColumn(
        "chain", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    wc = Window.partitionBy("route_id", "trip_id", "trip_headsign", "chain").orderBy(
        "from_scheduled", "to_scheduled", "from_stop_id", "to_stop_id")
    return c.withColumn("pos", F.row_number().over(wc)).drop("_start") \
        .withColumn("conn_id", F.xxhash64("route_id", "trip_id", "trip_headsign", "from_stop_id", "from_scheduled",
                                         "to_stop_id", "to_scheduled"))


BUCKET_SEC = 3600


def _fewest_legs_before(events: DataFrame, queries: DataFrame) -> DataFrame:
    """For each query (stop, t), the fewest legs among events at that stop with time <= t.

    A running minimum per stop would sort a busy stop in one task, so time
    is cut into hour buckets: the minimum inside the query's bucket comes
    from a running window per (stop, bucket); the minimum over all earlier
    buckets from a prefix window over the distinct (stop, bucket) table,
    whose size is bounded by the hours spanned, not by the rows.
    """
    from pyspark.sql import Window
    bucket = F.floor(F.col("t") / BUCKET_SEC)
    ev = events.withColumn("_b", bucket)
    q = queries.withColumn("_b", bucket)
    per_bucket = ev.groupBy("stop", "_b").agg(F.min("legs").alias("_bmin"))
    hours = (per_bucket.select("stop", "_b").unionByName(q.select("stop", "_b")).distinct()
             .join(per_bucket, ["stop", "_b"], "left"))
    before = Window.partitionBy("stop").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prefix = hours.select("stop", "_b", F.min("_bmin").over(before).alias("_earlier"))
    both = ev.withColumn("conn_id", F.lit(None).cast("long")).unionByName(q)
    w = Window.partitionBy("stop", "_b").orderBy("t", "_q").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = both.withColumn("_in", F.min("legs").over(w)).where(F.col("_q") == 1)
    best = F.least(F.col("_in"), F.col("_earlier"))
    return (inside.join(prefix, ["stop", "_b"], "left").withColumn("_best", best)
            .where(F.col("_best").isNotNull()).select("conn_id", "_best"))


def earliest_arrival(connections: DataFrame, origin: str, start_sec: int, transfer_sec: int = 0,
                     max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(stop_id, earliest arrival in local epoch seconds, legs) for every stop reachable from `origin`.

    Rounds add one boarding each.  A connection can be boarded at its
    departure stop when some arrival there (or the start, at the origin) is
    at least `transfer_sec` before its departure; the fewest legs among such
    arrivals is found with an as-of running minimum per stop.  Riding on
    along the trip chain needs no transfer: the legs of every later
    connection of the chain follow from a running minimum over the chain.
    Rounds stop when no connection improves.
    """
    from pyspark.sql import Window
    from transitlens.plans.storage import shared_root
    shared_root(connections.sparkSession)
    conns = connections.select("conn_id", "route_id", "trip_id", "trip_headsign", "chain", "pos",
                               "from_stop_id", "to_stop_id", "dep", "arr").checkpoint()
    legs = conns.select("conn_id").where(F.lit(False)).withColumn("legs", F.lit(None).cast("long")).checkpoint()
    origin_event = conns.sparkSession.createDataFrame([(origin, int(start_sec), 0)], "stop string, t long, legs long")
    chain_key = ["route_id", "trip_id", "trip_headsign", "chain"]
    for _ in range(max_rounds):
        reached = conns.join(legs, "conn_id").select(F.col("to_stop_id").alias("stop"), F.col("arr").alias("t"), "legs")
        events = reached.unionByName(origin_event).withColumn("_q", F.lit(0))
        queries = conns.select(F.col("from_stop_id").alias("stop"), (F.col("dep") - transfer_sec).alias("t"),
                               F.lit(None).cast("long").alias("legs"), F.lit(1).alias("_q"), "conn_id")
        boarded = _fewest_legs_before(events, queries).select("conn_id", (F.col("_best") + 1).alias("_board"))
        ride = Window.partitionBy(*chain_key).orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        rolled = (conns.join(boarded, "conn_id", "left")
                  .withColumn("_via", F.min(F.col("_board") - F.col("pos")).over(ride) + F.col("pos"))
                  .where(F.col("_via").isNotNull()).select("conn_id", F.col("_via").alias("_new")))
        merged = legs.join(rolled, "conn_id", "full_outer").select(
            "conn_id", F.least(F.col("legs"), F.col("_new")).alias("legs"),
            (F.col("legs").isNull() | (F.col("_new") < F.col("legs"))).alias("_better")).checkpoint()
        improved = merged.where(F.col("_better")).limit(1).count()
        legs = merged.drop("_better")
        if improved == 0:
            break
    else:
        raise RuntimeError("earliest arrival did not converge")
    done = conns.join(legs, "conn_id").select(F.col("to_stop_id").alias("stop_id"), "arr", "legs")
    # Earliest arrival, then fewest legs: the least (arr, legs) pair, combined map-side before the shuffle.
    best = (done.groupBy("stop_id").agg(F.min(F.struct("arr", "legs")).alias("_b"))
            .select("stop_id", F.col("_b.arr").alias("arrival_sec"), F.col("_b.legs").alias("legs"))
            .where(F.col("stop_id") != origin))
    start_row = conns.sparkSession.createDataFrame([(origin, int(start_sec), 0)],
                                                   "stop_id string, arrival_sec long, legs long")
    return best.unionByName(start_row)
