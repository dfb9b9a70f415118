"""CSV exports: headed files, sorted rows, local timestamps as text, exact text, no index column."""

from __future__ import annotations

import csv
import glob
import os

from transitlens.operators import trips, visits
from transitlens.sources import export, stop_lists
from transitlens.sources.tables import FeedTables


def _runs(spark, data_dir):
    t = FeedTables(spark, os.path.join(data_dir, "odd"))
    v = visits.stop_visits(t.arrival_polls, t.stop_places, t.route_labels, t.route_terminals)
    return trips.route_trips(v), t


def _read(folder):
    files = sorted(glob.glob(os.path.join(folder, "part-*.csv")))
    out = []
    for f in files:
        with open(f, newline="") as fh:
            out.append(list(csv.reader(fh)))
    return files, out


def test_trips_csv_parts_are_in_order(spark, data_dir, scratch_dir):
    runs, _ = _runs(spark, data_dir)
    path = export.write_trips_csv(runs.select("route_id", "trip_id", "route_direction", "scheduled_start"),
                                  os.path.join(scratch_dir, "trips"))
    _, parts = _read(path)
    rows = []
    for p in parts:
        assert p[0] == ["route_id", "trip_id", "route_direction", "scheduled_start"]
        rows += p[1:]
    keys = [(int(r[2]), r[3]) for r in rows]
    assert keys == sorted(keys) and len(rows) == runs.count()
    assert all(len(r[3]) == 19 and r[3][10] == " " for r in rows)


def test_stops_csv_has_one_stops_column(spark, data_dir, scratch_dir):
    t = FeedTables(spark, os.path.join(data_dir, "odd"))
    rows = stop_lists.route_stops(t.route_stop_lists)
    path = stop_lists.write_stops_csv(rows, os.path.join(scratch_dir, "stops"))
    _, parts = _read(path)
    assert all(p[0] == ["Stops"] for p in parts)
    written = sorted(r[0] for p in parts for r in p[1:] if r)
    expected = sorted(r.stop_id for r in rows.collect() if r.stop_id is not None)
    assert written == expected
