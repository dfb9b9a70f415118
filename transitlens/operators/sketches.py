"""Approximate summaries that stay cheap at scale.

* distinct counts with HyperLogLog++ (`approx_count_distinct`);
* quantiles with Spark's Greenwald-Khanna summaries (`percentile_approx`);
* heavy hitters with mergeable Misra-Gries summaries: each partition keeps
  at most k counters while it streams its Arrow batches, and the per-partition
  summaries (k rows each) are merged by one small aggregate.
"""

from __future__ import annotations

import sys

from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Ship this module's Python code with the tasks that run it, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DISTINCT_RSD = 0.005
QUANTILE_ACCURACY = 2000


def approx_distinct_per_route(polls: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact polls and approximate distinct trips, stops and visits per route."""
    visit = F.xxhash64("stop_id", "trip_headsign", "scheduled_arrival_time",
                       F.col("trip_headsign").isNull())
    return polls.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("polls"),
        F.approx_count_distinct("trip_id", rsd).alias("trips"),
        F.approx_count_distinct("stop_id", rsd).alias("stops"),
        F.approx_count_distinct(visit, rsd).alias("visits"))


def approx_quantiles(df: DataFrame, group: str, value: str, percents=(50, 90, 95),
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate percentiles (rank error about n / accuracy) per group."""
    v = df.where(F.col(value).isNotNull())
    qs = F.percentile_approx(value, [p / 100.0 for p in percents], accuracy)
    agg = v.groupBy(group).agg(F.count(F.lit(1)).alias("visits"), qs.alias("_q"))
    return agg.select(group, "visits", *[F.col("_q")[i].alias(f"p{p}") for i, p in enumerate(percents)])


def _misra_gries(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """Stream one partition's batches into at most k counters, plus its total decrement."""
    counts: dict = {}
    decrement = 0
    for pdf in batches:
        for item, n in pdf["item"].value_counts().items():
            counts[item] = counts.get(item, 0) + int(n)
        if len(counts) > k:
            cut = sorted(counts.values(), reverse=True)[k]
            decrement += cut
            counts = {i: c - cut for i, c in counts.items() if c > cut}
    rows = [(i, c, False) for i, c in counts.items()]
    rows.append((None, decrement, True))
    yield pd.DataFrame(rows, columns=["item", "count", "is_decrement"])


def heavy_hitters(df: DataFrame, column: str, k: int = 20) -> DataFrame:
    """Up to k (item, est_count) with true <= est <= true + n/k; every item above n/k is present.

    Each partition summarises its rows in one pass with k counters.  The
    summaries (at most k + 1 rows per partition) are merged by adding the
    counters of each item and cutting at the (k+1)-th largest sum; the
    estimate adds back all partition decrements, so it never undercounts.
    The merge runs over the small table of summaries only, and the ranking
    over its k + 1 largest counters.
    """
    items = df.where(F.col(column).isNotNull()).select(F.col(column).cast("string").alias("item"))
    summaries = items.mapInPandas(lambda it: _misra_gries(it, k), "item string, count long, is_decrement boolean")
    merged = summaries.groupBy("is_decrement", "item").agg(F.sum("count").alias("merged"))
    order = [F.col("merged").desc(), F.col("item").asc()]
    # The single decrement row, then the k + 1 largest merged counters: one top-(k + 2) over the summaries.
    small = merged.orderBy(F.col("is_decrement").desc(), *order).limit(k + 2)
    everything = Window.partitionBy()
    small = small.withColumn("_dec", F.sum(F.when(F.col("is_decrement"), F.col("merged"))).over(everything))
    cand = small.where(~F.col("is_decrement"))
    cand = cand.withColumn("_rank", F.row_number().over(Window.orderBy(*order)))
    cand = cand.withColumn("_cut", F.max(F.when(F.col("_rank") == k + 1, F.col("merged"))).over(everything))
    kept = cand.where((F.col("_rank") <= k) & (F.col("merged") > F.coalesce(F.col("_cut"), F.lit(0))))
    return kept.select(F.col("item").alias(column),
                       (F.col("merged") + F.coalesce(F.col("_dec"), F.lit(0))).cast("bigint").alias("est_count"))
