"""Hand-worked cases of slot assignment, departures, lateness and the end-to-end risk table."""

from __future__ import annotations

from tests.builders import day_slots, tod, trips


TIMETABLE = [("Weekday", "2025-09-08", ["06:00", "08:00", "23:20", "23:50"]),
             ("Saturday", "2025-09-13", ["09:00", "23:40"]),
             ("Sunday", "2025-09-14", ["10:00"])]


def _timetable_trips(spark, routes):
    rows = []
    for r in routes:
        for _, date, starts in TIMETABLE:
            for s in starts:
                ts = f"{date} {s}:00"
                rows.append((r, "h", f"t{s}", 0, "s", ts, ts, ts, ts))
    return trips(spark, rows)


PROFILE = "route_id string, route_direction int, day_type string, slot_tod int, slot_hhmm int, " \
          "trip_headsign string, scheduled_avg double, actual_avg double"


WEEK = [("2025-09-08", "08:00", "08:29"), ("2025-09-09", "08:03", "08:33"), ("2025-09-10", "08:05", "08:35"),
        ("2025-09-11", "08:10", "08:42"), ("2025-09-12", "08:09", "08:40")]


def _week_trips(spark, extra=()):
    rows = [("r", "h", "t", 0, "s", f"{d} 08:00:00", f"{d} {a}:00", f"{d} 08:30:00", f"{d} {e}:00")
            for d, a, e in list(WEEK) + list(extra)]
    return trips(spark, rows)


def test_stop_csv_round_trip_and_snapshots(spark, scratch_dir):
    import os

    from transitlens.sources import stop_lists, tables
    # Made-up stop ids, one with blanks to keep.
    stops = spark.createDataFrame([("1_10",), ("1_10",), (" 1_20 ",), (None,)], "stop_id string")
    path = stop_lists.write_stops_csv(stops, os.path.join(scratch_dir, "stops"))
    back = sorted(stop_lists.read_stops_csv(spark, path).collect(), key=lambda r: str(r.stop_id))
    # The null stop is an empty line, which the reader skips.
    assert [r.stop_id for r in back] == sorted(["1_10", "1_10", " 1_20 "], key=str)
    raw = spark.createDataFrame([("5", "12.0")], "trip string, seq string")
    both = tables.append_snapshots(raw.select("trip"), raw.select("trip", "seq"))
    assert both.count() == 2 and both.columns == ["trip", "seq"]


def test_buffer_time_index_cases(spark):
    from transitlens.operators import performance

    import datetime as dt

    def _plus(ts, minutes):
        return None if minutes is None else (dt.datetime.fromisoformat(ts) + dt.timedelta(minutes=minutes)).isoformat(sep=" ")

    def run(trip, start, minutes, actual_minutes, day="2025-09-08"):
        s = f"{day} {start}:00"
        rows.append(("r", "h", trip, 0, "s", s, s, _plus(s, minutes), _plus(s, actual_minutes)))

    rows = []
    # 08:00 slot: twenty runs of 30 min scheduled, actual 30..49 min, one repeated value at the top.
    for i, a in enumerate([30 + k for k in range(19)] + [48]):
        run(f"a{i}", "08:00" if i % 2 else "08:29", 30, a)
    # 08:30 slot starts at 08:30 exactly; a run without an actual end is left out.
    run("b1", "08:30", 20, 25)
    run("b2", "08:45", 20, None)
    # 09:00 slot: a zero-minute run, so both means are zero and the indices null.
    run("c1", "09:10", 0, 0)
    got = {r.start_slot_tod: r for r in performance.buffer_time_index(trips(spark, rows)).collect()}
    assert sorted(got) == [tod("08:00"), tod("08:30"), tod("09:00")]
    a = got[tod("08:00")]
    values = sorted([30 + k for k in range(19)] + [48])
    mean = sum(values) / 20
    assert a.runs == 20 and a.p95_actual_min == values[18] == 48
    assert abs(a.actual_mean_min - mean) < 1e-9 and a.scheduled_mean_min == 30.0
    assert abs(a.buffer_time_index - (48 - mean) / mean) < 1e-12
    assert abs(a.planning_time_index - 48 / 30) < 1e-12
    b = got[tod("08:30")]
    assert b.runs == 1 and b.p95_actual_min == 25 and b.buffer_time_index == 0.0
    c = got[tod("09:00")]
    assert c.runs == 1 and c.buffer_time_index is None and c.planning_time_index is None
