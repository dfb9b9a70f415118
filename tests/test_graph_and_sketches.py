"""Graph jobs against brute force on built rows; sketches against exact counts."""

from __future__ import annotations

import math
import os
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.builders import local_ms, lookups, polls
from transitlens.operators import graph, performance, sketches, visits


def _network(spark):
    """Three made-up routes over stops a..f, with a late duplicate run, a missing prediction and a backward one."""
    rows = []

    def run(route, trip, stops, start, gaps, pred_shift=0, missing=(), day="2025-09-08"):
        t = local_ms(f"{day} {start}:00")
        for i, s in enumerate(stops):
            sched = t + sum(gaps[:i]) * 1000
            pred = None if s in missing else sched + pred_shift * 1000
            rows.append(dict(route_id=route, trip_id=trip, trip_headsign=f"to {stops[-1]}", stop_id=s,
                             stop_sequence=i + 1, scheduled_arrival_time=sched,
                             predicted_arrival_time=pred, observed_at=sched))

    run("r1", "x1", ["a", "b", "c", "d"], "08:00", [300, 300, 300])
    run("r1", "x2", ["a", "b", "c", "d"], "08:20", [300, 300, 300])
    run("r2", "y1", ["b", "e", "f"], "08:07", [200, 200], pred_shift=60)
    run("r2", "y2", ["b", "e", "f"], "08:12", [100, 100])
    run("r3", "z1", ["c", "f"], "08:11", [60], missing=("f",))
    run("r3", "z2", ["d", "a"], "08:30", [-120])
    # Boardings an hour or more after arriving, and on the next day.
    run("r4", "w1", ["d", "g"], "10:05", [300])
    run("r4", "w2", ["f", "h"], "09:59", [120])
    run("r4", "w3", ["g", "h", "i"], "07:00", [600, 600], day="2025-09-09")
    places, labels, terminals = lookups(spark, places=[])
    v = visits.stop_visits(polls(spark, rows), places, labels, terminals)
    return v


def _brute_force(conns, origin, start, transfer):
    best = {}
    for c in conns:
        if c["from"] == origin and c["dep"] >= start + transfer:
            best[c["id"]] = 1
    changed = True
    while changed:
        changed = False
        for p in conns:
            if p["id"] not in best:
                continue
            for c in conns:
                same = (p["trip"] == c["trip"] and p["to"] == c["from"] and p["to_sched"] == c["from_sched"])
                if c["from"] == p["to"] and (same or c["dep"] >= p["arr"] + transfer):
                    if best.get(c["id"], math.inf) > best[p["id"]] + 1:
                        best[c["id"]] = best[p["id"]] + 1
                        changed = True
    out = {origin: (start, 0)}
    for c in conns:
        if c["id"] in best and c["to"] != origin:
            cur = out.get(c["to"])
            cand = (c["arr"], best[c["id"]])
            if cur is None or cand < cur:
                out[c["to"]] = cand
    return out


def test_earliest_arrival_matches_brute_force(spark):
    v = _network(spark)
    conns = graph.trip_connections(performance.segments(v))
    rows = [dict(id=r.conn_id, trip=(r.route_id, r.trip_id, r.trip_headsign), **{"from": r.from_stop_id},
                 to=r.to_stop_id, dep=r.dep, arr=r.arr, from_sched=r.from_scheduled, to_sched=r.to_scheduled)
            for r in conns.collect()]
    start = local_ms("2025-09-08 08:00:00") // 1000 - 7 * 3600
    for transfer in (0, 120):
        got = {r.stop_id: (r.arrival_sec, r.legs) for r in graph.earliest_arrival(conns, "a", start, transfer).collect()}
        assert got == _brute_force(rows, "a", start, transfer), transfer


def test_components_match_brute_force(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("d", "e"), ("f", "f"), ("g", "c"), ("h", "i"),
                                   ("i", "j"), ("j", "h")], "a string, b string")
    got = {r.node: (r.component, r.component_size) for r in graph.connected_components(edges).collect()}
    assert got == {"a": ("a", 4), "b": ("a", 4), "c": ("a", 4), "g": ("a", 4), "d": ("d", 2), "e": ("d", 2),
                   "f": ("f", 1), "h": ("h", 3), "i": ("h", 3), "j": ("h", 3)}


def test_heavy_hitters_bounds(spark, data_dir):
    polls_df = spark.read.parquet(os.path.join(data_dir, "odd", "arrival_polls.parquet")).repartition(7)
    k = 20
    exact = Counter(r.stop_id for r in polls_df.select("stop_id").collect())
    n = sum(exact.values())
    got = {r.stop_id: r.est_count for r in sketches.heavy_hitters(polls_df, "stop_id", k).collect()}
    assert len(got) <= k
    for s, c in exact.items():
        if c > n / k:
            assert s in got
    for s, est in got.items():
        assert exact[s] <= est <= exact[s] + n / k


def test_approx_distinct_and_quantiles(spark, data_dir):
    from transitlens.plans import jobs
    tables = os.path.join(data_dir, "sf0.01")
    p = spark.read.parquet(os.path.join(tables, "arrival_polls.parquet"))
    exact = {r.route_id: r for r in p.groupBy("route_id").agg(
        F.countDistinct("trip_id").alias("trips"), F.countDistinct("stop_id").alias("stops"),
        F.countDistinct(F.struct("stop_id", "trip_headsign", "scheduled_arrival_time")).alias("visits")).collect()}
    approx = jobs.approx_distinct_trips(spark, tables).collect()
    for r in approx:
        for c in ("trips", "stops", "visits"):
            assert abs(r[c] - exact[r.route_id][c]) <= 0.10 * exact[r.route_id][c]
    exact_q = {r.route_id: r for r in jobs.route_delay_percentiles(spark, tables).collect()}
    devs = {}
    for r in jobs.stop_visits(spark, tables).select("route_id", "schedule_deviation").collect():
        if r.schedule_deviation is not None:
            devs.setdefault(r.route_id, []).append(r.schedule_deviation)
    for r in jobs.approx_route_delay_quantiles(spark, tables).collect():
        vals = sorted(devs[r.route_id])
        assert r.visits == exact_q[r.route_id].visits == len(vals)
        for p_, col in ((50, "p50"), (90, "p90"), (95, "p95")):
            target = math.ceil(p_ * len(vals) / 100)
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert ranks and min(abs(x - target) for x in ranks) <= 0.01 * len(vals) + 1


def _fixpoint_reachability(con):
    """Earliest arrival and fewest legs by repeated relaxation over connections built from the SQL visits."""
    import bisect
    conns = con.execute("""
        SELECT a.stop_id, b.stop_id, epoch(a.predicted_arrival)::BIGINT, epoch(b.predicted_arrival)::BIGINT
        FROM v a JOIN v b ON a.route_id = b.route_id AND a.trip_id = b.trip_id AND a.trip_headsign = b.trip_headsign
         AND b.stop_sequence = a.stop_sequence + 1
         AND epoch(b.scheduled_arrival) - epoch(a.scheduled_arrival) BETWEEN 0 AND 3600
        WHERE a.predicted_arrival IS NOT NULL AND b.predicted_arrival IS NOT NULL""").fetchall()
    origin = con.execute("SELECT stop_id FROM v GROUP BY 1 ORDER BY count(*) DESC, stop_id LIMIT 1").fetchone()[0]
    start = con.execute(f"SELECT min(epoch(scheduled_arrival))::BIGINT FROM v WHERE stop_id = '{origin}'").fetchone()[0]
    legs = [None] * len(conns)
    changed = True
    while changed:
        events = {origin: [(start, 0)]}
        for i, (_, to, _, arr) in enumerate(conns):
            if legs[i] is not None:
                events.setdefault(to, []).append((arr, legs[i]))
        fewest = {}
        for s, lst in events.items():
            lst.sort()
            running, m = [], math.inf
            for _, n in lst:
                m = min(m, n)
                running.append(m)
            fewest[s] = ([t for t, _ in lst], running)
        changed = False
        for i, (frm, _, dep, _) in enumerate(conns):
            if frm in fewest:
                times, running = fewest[frm]
                k = bisect.bisect_right(times, dep)
                if k and (legs[i] is None or running[k - 1] + 1 < legs[i]):
                    legs[i] = running[k - 1] + 1
                    changed = True
    out = {origin: (start, 0)}
    for i, (_, to, _, arr) in enumerate(conns):
        if legs[i] is not None and to != origin and (to not in out or (arr, legs[i]) < out[to]):
            out[to] = (arr, legs[i])
    return out
