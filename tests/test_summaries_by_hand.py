"""Summaries over a few rows whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt

from tests import builders
from transitlens.operators import performance

VISITS = ("route_id string, stop_id string, trip_headsign string, trip_id string, stop_sequence int, scheduled_arrival timestamp_ntz, "
          "predicted_arrival timestamp_ntz")


def at(text: str, day: int = 8) -> dt.datetime:
    hour, minute, second = (*map(int, text.split(":")), 0)[:3]
    return dt.datetime(2025, 9, day, hour, minute, second)


def visits(spark, rows):
    return spark.createDataFrame(rows, VISITS)


def test_worst_trips_break_ties_by_start_trip_and_stop(spark):
    schema = ("route_id string, trip_id string, trip_headsign string, route_direction int, start_stop_id string, "
              "scheduled_start timestamp_ntz, dropoff_deviation_sec int, actual_min double")
    rows = [("r", "b", "h", 0, "s1", at("8:00"), 60, 1.0), ("r", "a", "h", 0, "s2", at("8:00"), 60, 1.0), ("r", "a", "h", 0, "s1", at("8:00"), 60, 1.0),
            ("r", "c", "h", 0, "s1", at("7:00"), 60, 1.0), ("r", "d", "h", 0, "s1", at("9:00"), 90, 1.0), ("r", "e", "h", 0, "s1", at("6:00"), None, 1.0),
            ("q", "z", "h", 0, "s1", at("6:00"), -5, 1.0)]
    got = performance.worst_trips(spark.createDataFrame(rows, schema), k=4).collect()
    assert sorted((r.route_id, r["rank"], r.trip_id, r.start_stop_id) for r in got) == [
        ("q", 1, "z", "s1"), ("r", 1, "d", "s1"), ("r", 2, "c", "s1"), ("r", 3, "a", "s1"), ("r", 4, "a", "s2")]


def test_a_run_past_midnight_keeps_its_day(spark):
    rows = [("r", "s1", "h", "t", 1, at("23:50"), at("23:50")), ("r", "s2", "h", "t", 2, at("0:10", 9), None),
            ("r", "s4", "h", "t", 4, at("2:59", 9), at("3:05", 9)), ("r", "s1", "h", "t", 1, at("3:00", 9), None),
            ("r", "s9", "h", "t", None, at("5:00", 9), None)]
    got = {r.service_date.day: (r.visits, r.max_stop_sequence, r.completeness, r.with_prediction)
           for r in performance.trip_completeness(visits(spark, rows)).collect()}
    assert got == {8: (3, 4, 0.75, 2), 9: (1, 1, 1.0, 0)}


def test_headways_skip_pairs_without_a_prediction(spark):
    rows = [("r", "s", "h", "a", 1, at("8:00"), at("8:01")), ("r", "s", "h", "b", 1, at("8:10"), at("8:15")), ("r", "s", "h", "c", 1, at("8:20"), None),
            ("r", "s", "h", "d", 1, at("8:30"), at("8:30")), ("r", "s", "h", "e", 1, at("8:40"), at("8:48")), ("r", "s", "h", "f", 1, at("8:00", 9), at("8:00", 9))]
    (got,) = performance.headway_regularity(visits(spark, rows)).collect()
    assert (got.pairs, got.mean_scheduled_headway_sec, got.mean_actual_headway_sec, got.sd_actual_headway_sec) == (2, 600.0, 960.0, 120.0)


def test_segments_need_the_next_stop_within_an_hour(spark):
    rows = [("r", "s1", "h", "t", 1, at("8:00"), at("8:02")), ("r", "s2", "h", "t", 2, at("8:05"), at("8:09")), ("r", "s3", "h", "t", 3, at("9:06"), at("9:06")),
            ("r", "s5", "h", "t", 5, at("9:10"), at("9:10")), ("r", "s1", "h", "t", 1, at("8:00", 9), None), ("r", "s2", "h", "t", 2, at("8:15", 9), at("8:15", 9))]
    got = [(r.from_stop_id, r.to_stop_id, r.segments, r.mean_scheduled_sec, r.mean_actual_sec) for r in performance.segment_travel_times(visits(spark, rows)).collect()]
    assert got == [("s1", "s2", 2, 600.0, 420.0)]


def test_prediction_errors_match_visits_without_a_headsign(spark):
    due = builders.local_ms("2025-09-08 10:00:00")
    poll = lambda minutes_before, predicted, away: dict(
        trip_headsign=None, scheduled_arrival_time=due, observed_at=due - minutes_before * 60_000, predicted_arrival_time=due + predicted * 1000, number_of_stops_away=away)
    rows = [poll(12, 0, 5), poll(12, 0, 5), poll(1, 90, 0), poll(7, 30, 3)]  # the second row repeats the first
    got = {r.lead_bucket: (r.polls, r.mean_error_sec, r.mean_abs_error_sec) for r in performance.prediction_error_by_lead_time(builders.polls(spark, rows)).collect()}
    assert got == {10: (1, -90.0, 90.0), 5: (1, -60.0, 60.0), 0: (1, 0.0, 0.0)}
