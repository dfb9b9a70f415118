"""Jobs on what riders meet, against SQL and hand-worked rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests import builders
from tests.compare import assert_same_rows, duck
from transitlens.operators import rides
from transitlens.plans import jobs, statements


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query", ["unobserved_runs", "missed_transfers", "route_alternatives", "run_positions_by_minute"])
def test_job_matches_sql(spark, data_dir, folder, query):
    tables = os.path.join(data_dir, folder)
    assert_same_rows(getattr(jobs, query)(spark, tables), duck(tables), statements.statement(query))


def test_positions_between_polls(spark):
    at = builders.local_ms("2025-09-08 10:00:30")
    rows = [dict(observed_at=at + 1000 * s, distance_along_trip=d, scheduled_arrival_time=at) for s, d in ((0, 0.0), (60, 600.0), (90, 900.0), (900, 5000.0))]
    got = sorted((r.minute.strftime("%H:%M"), r.distance_m) for r in rides.run_positions_by_minute(builders.polls(spark, rows)).collect())
    assert got == [("10:01", 300.0), ("10:02", 900.0)]


def test_positions_go_on_past_the_full_hour(spark):
    at = builders.local_ms("2025-09-08 10:55:30")
    def minutes(*seconds, **options):
        rows = [dict(observed_at=at + 1000 * s, distance_along_trip=float(s), scheduled_arrival_time=at) for s in seconds]
        got = rides.run_positions_by_minute(builders.polls(spark, rows), **options).collect()
        return sorted((r.minute.strftime("%H:%M"), r.distance_m) for r in got)
    whole = [(f"{10 + m // 60}:{m % 60:02d}", 60.0 * (m - 55) - 30) for m in range(56, 66)]
    assert minutes(0, 600) == whole  # just close enough
    assert minutes(0, 601) == []
    assert minutes(0, 270, 600) == whole  # a poll at eleven sharp
    assert minutes(270, max_gap_sec=0) == [("11:00", 270.0)]
    assert len(minutes(0, 7200, max_gap_sec=7200)) == 120


def test_position_is_the_mean_of_the_distinct_polls_of_a_moment(spark):
    at = builders.local_ms("2025-09-08 10:00:00")
    def poll(distance, trip="t1", **other):
        return dict(observed_at=at, scheduled_arrival_time=at, trip_id=trip, distance_along_trip=distance, **other)
    rows = [poll(0.0), poll(0.0), poll(0.0, trip_headsign=None), poll(0.0, trip_headsign=None), poll(300.0),  # three distinct rows
            poll(None), poll(None, trip="t2"), poll(50.0, trip=None), poll(50.0, trip=None)]
    got = {r.trip_id: r.distance_m for r in rides.run_positions_by_minute(builders.polls(spark, rows)).collect()}
    assert got == {"t1": 100.0, None: 50.0}
    assert rides.run_positions_by_minute(builders.polls(spark, [])).collect() == []


def test_positions_shuffle_the_polls_once(spark):
    found = rides.run_positions_by_minute(builders.polls(spark, [{}]))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_runs_that_nobody_saw_on_a_day_they_were_due(spark):
    """Monday and Tuesday are of one day type; Monday's last run ends at half past two."""
    def poll(route, trip, when):
        return dict(route_id=route, trip_id=trip, scheduled_arrival_time=builders.local_ms(f"2025-09-{when}:00"))
    rows = [poll("r1", "a", "08 10:00"), poll("r1", "a", "08 10:00"), poll("r1", "a", "09 10:00"),  # both weekdays
            poll("r1", "b", "09 02:30"),  # still Monday's
            poll("r2", "b", "09 03:00"),  # Tuesday's first; another route's trip of that name
            poll("r1", "c", "13 09:00"), poll("r1", "A", "13 09:00")]  # Saturday is a type of its own
    found = rides.unobserved_runs(builders.polls(spark, rows))
    got = sorted((r.route_id, r.trip_id, r.service_date.day, r.day_type, r.due_dates, r.observed_dates) for r in found.collect())
    assert got == [("r1", "b", 9, "Weekday", 2, 1), ("r2", "b", 8, "Weekday", 2, 1)]
    some = rides.unobserved_runs(builders.polls(spark, rows), ["r2"]).collect()
    assert [(r.route_id, r.due_dates) for r in some] == [("r2", 2)]  # the other routes' dates still count


def test_only_the_first_connection_counts(spark):
    def visit(route, trip, scheduled, arrives, departs, stop="s", sign="h"):
        at = lambda text: text and dt.datetime(2025, 9, 8, *map(int, text.split(":")))
        return (stop, route, sign, trip, at(scheduled), at(arrives), at(departs))
    rows = [
        visit("a", "a1", "8:00:00", "8:06:00", None),   # late: b1 has left, and b2 doesn't take its place
        visit("b", "b1", "8:05:00", None, "8:05:30"),
        visit("b", "b2", "8:10:00", None, "8:10:00"),
        visit("a", "a2", "8:10:00", "8:10:00", None),   # b2 leaves in the very second of arrival: reached
        visit("a", "a3", "9:00:00", "9:00:00", None),   # b3 comes after exactly a quarter of an hour, b4 a second later
        visit("b", "b3", "9:15:00", None, "9:15:00"),
        visit("a", "a4", "10:00:00", "10:00:00", None),
        visit("b", "b4", "10:15:01", None, "10:16:00"),
        visit("a", "a5", "11:00:00", "11:02:00", None),  # two buses at once: the trip that is first by name
        visit("b", "b6", "11:01:00", None, "11:03:00"),
        visit("b", "B7", "11:01:00", None, "11:01:00"),
        visit("a", "a6", "12:00:00", "12:02:00", None),  # nothing is known about the first connection
        visit("b", "b8", "12:01:00", None, None),
        visit("b", "b9", "12:02:00", None, "12:01:00"),
        visit("a", "a7", "13:00:00", "13:05:00", None),
        visit("b", "c1", "13:01:00", None, "13:01:00", stop="other"),
        visit("b", "c2", "13:01:00", None, "13:01:00", sign=None),
    ]
    schema = ("stop_id string, route_id string, trip_headsign string, trip_id string, scheduled_arrival timestamp_ntz, "
              "predicted_arrival timestamp_ntz, predicted_departure timestamp_ntz")
    (got,) = rides.missed_transfers(spark.createDataFrame(rows, schema)).collect()
    assert (got.stop_id, got.from_route_id, got.to_route_id) == ("s", "a", "b")
    assert (got.transfers, got.missed, got.missed_share) == (4, 2, 0.5)


def test_backtest_ignores_the_test_day_in_its_advice(spark):
    def run(day, minutes):
        start = dt.datetime(2025, 9, day, 8, 0)
        end = start + dt.timedelta(minutes=minutes)
        return ("r1", "North", "t", 0, "s1", str(start), str(start), str(start + dt.timedelta(minutes=30)), str(end))
    runs = builders.trips(spark, [run(8, 30), run(9, 30), run(10, 75)])
    got = {(r.slot_tod, r.suggested_tod): (r.runs, r.late_runs, r.mean_minutes_late)
           for r in rides.backtest_suggestions(runs, builders.day_slots(spark)).collect()}
    assert got[(builders.tod("08:30"), builders.tod("08:00"))] == (1, 1, 45.0)
    assert got[(builders.tod("09:00"), builders.tod("08:00"))] == (1, 1, 15.0)
