"""Jobs on the network and its fleet, against SQL and against brute force over small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random

import numpy as np
import pytest

from tests import builders
from tests.compare import assert_same_rows, duck
from transitlens.operators import fleet, network
from transitlens.plans import jobs, statements

DAY = dt.date(2025, 9, 8)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query", ["walking_transfers", "infer_route_terminals", "rebuild_timetable", "buses_needed", "delay_periods"])
def test_job_matches_sql(spark, data_dir, folder, query):
    tables = os.path.join(data_dir, folder)
    assert_same_rows(getattr(jobs, query)(spark, tables), duck(tables), statements.statement(query))


def test_walks_across_the_pole_and_the_meridian(spark):
    places = [("a", "A", 90.0, 0.0), ("b", "B", 89.999, 77.0), ("c", "C", 10.0, 180.0), ("d", "D", 10.0, -179.999), ("e", "E", 10.0, 179.0),
              ("f", "F", float("nan"), 0.0), ("g", "G", None, 1.0), ("h", "H", 10.0, -180.0), ("c", "again", 10.0, 180.0)]
    found = network.walking_transfers(builders.table(spark, "stop_places", places)).collect()
    assert {(r.from_stop_id, r.to_stop_id) for r in found} == {p for pair in ("ab", "cd", "ch", "dh") for p in (tuple(pair), tuple(pair[::-1]))}
    assert {round(r.distance_m, 6) for r in found if {r.from_stop_id, r.to_stop_id} == {"c", "h"}} == {0.0}


def fewest_buses(runs, layover):
    """Runs less the greatest matching of runs with the next one of the same bus."""
    follows = {i: [j for j, b in enumerate(runs) if b[0] != a[0] and b[1] >= a[2] + layover] for i, a in enumerate(runs)}
    bus_of = {}

    def place(i, seen):
        for j in follows[i]:
            if j not in seen:
                seen.add(j)
                if j not in bus_of or place(bus_of[j], seen):
                    bus_of[j] = i
                    return True
        return False

    return len(runs) - sum(place(i, set()) for i in range(len(runs)))


def test_fewest_buses_equal_a_matching(spark):
    pick, rows, want = random.Random(3), [], {}
    for route in range(12):
        runs = []
        for n in range(pick.randint(1, 14)):
            start = pick.randrange(0, 6 * 3600, 300)
            runs.append((pick.randint(0, 1), start, start + pick.randrange(0, 3600, 300)))
            at = [str(dt.datetime(2025, 9, 8, 6) + dt.timedelta(seconds=s)) for s in runs[-1][1:]]
            rows.append((f"r{route}", "North", f"t{n}", runs[-1][0], "s1", at[0], at[0], at[1], None if n % 3 else at[0]))
        late = [(d, s, e if n % 3 else s) for n, (d, s, e) in enumerate(runs)]
        want[f"r{route}"] = (len(runs), fewest_buses(runs, 300), fewest_buses(late, 300))
    found = fleet.buses_needed(builders.trips(spark, rows)).collect()
    assert {r.route_id: (r.runs, r.buses_scheduled, r.buses_actual) for r in found} == want


def test_cuts_cost_least():
    pick = np.random.default_rng(5)
    for _ in range(60):
        days = [pick.integers(-200, 200) * (pick.random() < 0.5) + pick.integers(-30, 30, pick.integers(1, 6)) for _ in range(pick.integers(1, 8))]
        everything = np.concatenate(days)

        def cost(cuts):
            parts = [np.concatenate(days[a:b]) for a, b in itertools.pairwise([0, *cuts, len(days)])]
            return sum(((p - p.mean()) ** 2).sum() + 3 * everything.var() * np.log(len(everything)) for p in parts)

        ways = [c for n in range(len(days)) for c in itertools.combinations(range(1, len(days)), n)]
        found = fleet.cut_points(*(np.array([f(d) for d in days]) for f in (len, np.sum, lambda d: (d * d).sum())), 3.0)
        assert found[0] == 0 and cost(found[1:]) == pytest.approx(min(map(cost, ways)))
    assert fleet.cut_points(np.array([2, 2]), np.array([6, 6]), np.array([18, 18]), 3.0) == [0]  # all equal


def journeys(trips, walks, destination):
    """All journeys of up to four rides, less those that another one from the same stop makes pointless."""
    found = set()

    def ride(stop, since, start, first, used):
        for name, calls in trips.items():
            for i, (at, _, leaves) in enumerate(calls):
                if at == stop and leaves >= since and len(used) < 4:
                    for to, arrives, _ in calls[i + 1:]:
                        if arrives >= leaves:
                            begin = leaves if first is None else first
                            if to == destination:
                                found.add((start, begin, arrives, len(used)))
                            for near, seconds in [(to, 0), *((b, s) for (a, b), s in walks.items() if a == to)]:
                                ride(near, arrives + seconds, start, begin, (*used, name))

    for stop in {c[0] for calls in trips.values() for c in calls} - {destination}:
        ride(stop, 0, stop, None, ())
    better = lambda a, b: a[0] == b[0] and a != b and a[1] >= b[1] and a[2] <= b[2] and a[3] <= b[3]
    return {j for j in found if not any(better(o, j) for o in found)}


def test_worthwhile_journeys(spark):
    pick, trips = random.Random(11), {}
    for n in range(16):
        at, calls = pick.randrange(0, 7200, 60), []
        for stop in pick.sample("abcdefgh", 4):
            calls.append((stop, at, at + pick.choice([0, 30])))
            at += pick.randrange(120, 1200, 60)
        trips[f"t{n}"] = calls
    walks = {("b", "c"): 90.5, ("c", "b"): 90.5, ("e", "h"): 200.0, ("h", "e"): 200.0}
    noon = builders.local_ms(f"{DAY} 12:00:00")
    rows = [dict(trip_id=t, stop_id=s, stop_sequence=i, scheduled_arrival_time=noon + 1000 * a, scheduled_departure_time=noon + 1000 * d)
            for t, calls in trips.items() for i, (s, a, d) in enumerate(calls)]
    rows += [rows[0], dict(rows[5], stop_sequence=None), dict(rows[7], scheduled_arrival_time=noon - 86_400_000)]
    on_foot = spark.createDataFrame([(a, b, 1.2 * s, s) for (a, b), s in walks.items()], "from_stop_id string, to_stop_id string, distance_m double, walk_sec double")
    found = network.day_journeys(builders.polls(spark, rows), on_foot, DAY, "a").collect()
    seconds = lambda t: int((t - dt.datetime.combine(DAY, dt.time(12))).total_seconds())
    assert {(r.stop_id, seconds(r.departure), seconds(r.arrival), r.changes) for r in found} == journeys(trips, walks, "a")
    assert len(found) == len({tuple(r[:4]) for r in found}) and max(r.changes for r in found) >= 1
    for r in found:  # the trips named are such a journey
        first, last = trips[r.trip_ids[0]], trips[r.trip_ids[-1]]
        assert len(r.trip_ids) == r.changes + 1
        assert (r.stop_id, seconds(r.departure)) in {(s, d) for s, _, d in first} and ("a", seconds(r.arrival)) in {c[:2] for c in last}


def test_no_polls(spark):
    polls, places = builders.polls(spark, []), builders.table(spark, "stop_places", [])
    assert network.day_journeys(polls, network.walking_transfers(places)).count() == 0
    assert network.infer_route_terminals(polls, places).count() == network.rebuild_timetable(polls).count() == 0
    runs = builders.trips(spark, [])
    assert fleet.buses_needed(runs).count() == 0


def test_timetable_tables_are_written(spark, data_dir, monkeypatch, scratch_dir):
    monkeypatch.setattr(jobs.storage, "new_run_folder", lambda *_: scratch_dir)
    times = jobs.rebuild_timetable(spark, os.path.join(data_dir, "sf0.001"))
    read = lambda name: spark.read.parquet(f"{scratch_dir}/{name}")
    assert read("stop_times").count() == times.count()
    assert read("trips").count() == times.select("route_id", "trip_id").distinct().count()
    assert read("stops").count() == times.select("stop_id").distinct().count()
    assert read("routes").columns == ["route_id", "route"] and "service_id" in read("service_days").columns
