"""Hand-worked cases of poll conversion, the closest poll of a visit and run pairing."""

from __future__ import annotations

import datetime as dt

from tests.builders import local_ms, lookups, polls
from transitlens.operators import trips, visits

SCHED = 1532962800999  # Monday 2018-07-30 08:00:00 local, with sub-second noise


def _visit_rows(spark, rows, **kw):
    places, labels, terminals = lookups(spark, **kw)
    return visits.stop_visits(polls(spark, rows), places, labels, terminals)


def test_prediction_conversion_and_imputation(spark):
    cases = [(1532962980000, 125, dt.datetime(2018, 7, 30, 8, 3, 0)),
             (0, 125, dt.datetime(2018, 7, 30, 8, 2, 5)),
             (0, -60, dt.datetime(2018, 7, 30, 7, 59, 0)),
             (0, None, None),
             (None, 125, None)]
    rows = [dict(stop_id=f"s{i}", scheduled_arrival_time=SCHED, predicted_arrival_time=p, schedule_deviation=d)
            for i, (p, d, _) in enumerate(cases)]
    out = {r.stop_id: r for r in _visit_rows(spark, rows).collect()}
    for i, (_, _, expected) in enumerate(cases):
        r = out[f"s{i}"]
        assert r.scheduled_arrival == dt.datetime(2018, 7, 30, 8, 0, 0)
        assert r.predicted_arrival == expected


def test_closest_poll_rules(spark):
    t = local_ms("2025-09-08 08:00:00")
    rows = [
        # stops away 3, -1, 2: the -1 poll wins
        dict(stop_id="a", scheduled_arrival_time=t, observed_at=1, number_of_stops_away=3),
        dict(stop_id="a", scheduled_arrival_time=t, observed_at=2, number_of_stops_away=-1),
        dict(stop_id="a", scheduled_arrival_time=t, observed_at=3, number_of_stops_away=2),
        # 1 then -1 tie on distance: the later poll wins
        dict(stop_id="b", scheduled_arrival_time=t, observed_at=1, number_of_stops_away=1),
        dict(stop_id="b", scheduled_arrival_time=t, observed_at=2, number_of_stops_away=-1),
        # a missing count sorts first
        dict(stop_id="c", scheduled_arrival_time=t, observed_at=1, number_of_stops_away=None),
        dict(stop_id="c", scheduled_arrival_time=t, observed_at=2, number_of_stops_away=0),
        # a null headsign is a visit of its own
        dict(stop_id="c", trip_headsign=None, scheduled_arrival_time=t, observed_at=5, number_of_stops_away=4),
    ]
    out = {(r.stop_id, r.trip_headsign): r.observed_at for r in _visit_rows(spark, rows).collect()}
    assert out == {("a", "North End"): 2, ("b", "North End"): 2, ("c", "North End"): 1, ("c", None): 5}


def test_lookups_never_add_rows_and_unlocated_endpoint(spark):
    t = local_ms("2025-09-08 08:00:00")
    places = [("s1", "One", 47.6, -122.3), ("s1", "One again", 47.61, -122.31), ("s2", "Two", None, None)]
    terminals = [("r1", "s1", "Start - North"), ("r1", "s1", "Stop - South"), ("r1", "s2", "Stop - North")]
    rows = [dict(stop_id="s1", scheduled_arrival_time=t), dict(stop_id="s2", scheduled_arrival_time=t + 600000)]
    v = _visit_rows(spark, rows, places=places, terminals=terminals)
    got = {r.stop_id: (r.role, r.direction, r.latitude) for r in v.collect()}
    # Stop - South ranks before Start - North; the first located row by latitude is kept.
    assert got == {"s1": ("Stop", "South", 47.6), "s2": ("Stop", "North", None)}
    ends = visits.endpoint_visits(v).collect()
    assert [r.stop_id for r in ends] == ["s1"]
    assert ends[0].position == 1


def _pairing(spark, rows):
    terminals = [("r1", "s1", "Start - North"), ("r1", "s3", "Stop - North")]
    v = _visit_rows(spark, rows, terminals=terminals)
    return trips.route_trips(v).collect()


def test_visits_of_some_stops_are_those_of_all_stops_filtered(spark):
    at = local_ms("2025-09-08 10:00:00")
    rows = [dict(route_id=route, stop_id=stop, trip_headsign=sign, scheduled_arrival_time=at, observed_at=at + seen, number_of_stops_away=away)
            for route, stop, sign in (("r1", "s1", "North End"), ("r1", "s1", None), ("r1", "s2", "North End"), ("r2", "s1", "North End"), (None, "s1", "North End"))
            for seen, away in ((0, 3), (1, 1), (1, 1), (2, None))]
    places, labels, terminals = lookups(spark)
    every = visits.stop_visits(polls(spark, rows), places, labels, terminals)
    for wanted in ([("r1", "s1"), ("r1", "s1"), ("r2", "s2"), (None, "s1")], []):
        stops = spark.createDataFrame(wanted, "route_id string, stop_id string")
        some = visits.stop_visits(polls(spark, rows), places, labels, terminals, stops=stops)
        expected = [r for r in every.collect() if r.route_id and (r.route_id, r.stop_id) in wanted]
        assert len(expected) == (2 if wanted else 0)
        assert sorted(map(str, some.collect())) == sorted(map(str, expected))


def test_start_start_stop_pairs_from_second_start(spark):
    rows = [dict(stop_id="s1", scheduled_arrival_time=local_ms("2025-09-08 08:00:00")),
            dict(stop_id="s1", scheduled_arrival_time=local_ms("2025-09-08 08:10:00")),
            dict(stop_id="s3", scheduled_arrival_time=local_ms("2025-09-08 08:40:00"))]
    (t,) = _pairing(spark, rows)
    assert t.scheduled_start == dt.datetime(2025, 9, 8, 8, 10) and t.scheduled_min == 30.0
    assert (t.route_direction, t.day_type, t.day_of_week, t.day_name) == (1, "Weekday", 2, "Monday")


def test_start_stop_stop_pairs_to_first_stop(spark):
    rows = [dict(stop_id="s1", scheduled_arrival_time=local_ms("2025-09-08 08:00:00")),
            dict(stop_id="s3", scheduled_arrival_time=local_ms("2025-09-08 08:30:00")),
            dict(stop_id="s3", scheduled_arrival_time=local_ms("2025-09-08 08:45:00"))]
    (t,) = _pairing(spark, rows)
    assert t.scheduled_end == dt.datetime(2025, 9, 8, 8, 30)


def test_lone_start_pairs_with_next_days_stop(spark):
    rows = [dict(stop_id="s1", scheduled_arrival_time=local_ms("2025-09-08 08:00:00")),
            dict(stop_id="s3", scheduled_arrival_time=local_ms("2025-09-09 08:30:00"))]
    (t,) = _pairing(spark, rows)
    assert t.scheduled_min == 1470.0


def test_null_headsign_never_pairs(spark):
    rows = [dict(stop_id="s1", trip_headsign=None, scheduled_arrival_time=local_ms("2025-09-08 08:00:00")),
            dict(stop_id="s3", trip_headsign=None, scheduled_arrival_time=local_ms("2025-09-08 08:30:00"))]
    assert _pairing(spark, rows) == []


def test_positions_equal_a_route_wide_row_number(spark, data_dir):
    import os

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from transitlens.plans import jobs
    ends = jobs.endpoint_visits(spark, os.path.join(data_dir, "odd"))
    order = [F.col(c).asc_nulls_first() for c in visits.POSITION_ORDER]
    check = ends.withColumn("_rn", F.row_number().over(Window.partitionBy("route_id").orderBy(*order)))
    assert check.where(F.col("_rn") != F.col("position")).count() == 0


def test_excess_wait_time_cases(spark):
    from transitlens.operators import performance

    def bus(trip, sched, actual, stop="s1"):
        s = local_ms(f"2025-09-08 {sched}:00")
        return dict(trip_id=trip, stop_id=stop, scheduled_arrival_time=s, observed_at=s,
                    predicted_arrival_time=local_ms(f"2025-09-08 {actual}:00"))

    rows = [
        # s1, 08:xx: scheduled every 10 min; the third bus overtakes the second (a zero gap).
        bus("a", "08:00", "08:00"), bus("b", "08:10", "08:18"), bus("c", "08:20", "08:16"), bus("d", "08:30", "08:30"),
        # s2, 09:xx: two buses at the same predicted time, so every actual gap is zero.
        bus("e", "09:00", "09:05", "s2"), bus("f", "09:10", "09:05", "s2"),
        # s3, 10:xx: two buses at the same scheduled time (no positive scheduled gap) are left out.
        bus("g", "10:00", "10:00", "s3"), bus("h", "10:00", "10:03", "s3"),
    ]
    places, labels, terminals = lookups(spark)
    v = visits.stop_visits(polls(spark, rows), places, labels, terminals)
    got = {(r.stop_id, r.hour): r for r in performance.excess_wait_time(v).collect()}
    assert sorted(got) == [("s1", 8), ("s2", 9)]
    a = got[("s1", 8)]
    gaps = [18 * 60, 0, 14 * 60]
    assert a.pairs == 3 and a.scheduled_wait_sec == 300.0
    assert abs(a.actual_wait_sec - sum(g * g for g in gaps) / (2 * sum(gaps))) < 1e-9
    assert abs(a.excess_wait_sec - (a.actual_wait_sec - 300.0)) < 1e-9
    b = got[("s2", 9)]
    assert b.pairs == 1 and b.scheduled_wait_sec == 300.0 and b.actual_wait_sec is None and b.excess_wait_sec is None


def test_headway_adherence_bounds_are_inclusive(spark):
    from transitlens.operators import performance

    def bus(trip, sched, actual):
        s = local_ms(f"2025-09-08 {sched}:00")
        return dict(trip_id=trip, scheduled_arrival_time=s, observed_at=s,
                    predicted_arrival_time=local_ms(f"2025-09-08 {actual}:00"))

    # Scheduled every 10 minutes; actual gaps 5 (exactly half), 4, 15 (exactly one and a half) and 16 minutes.
    rows = [bus("a", "08:00", "08:00"), bus("b", "08:10", "08:05"), bus("c", "08:20", "08:09"),
            bus("d", "08:30", "08:24"), bus("e", "08:40", "08:40")]
    places, labels, terminals = lookups(spark)
    v = visits.stop_visits(polls(spark, rows), places, labels, terminals)
    (r,) = performance.headway_adherence(v).collect()
    assert (r.pairs, r.adherent_share, r.bunched_share, r.gapped_share) == (4, 0.5, 0.25, 0.25)
