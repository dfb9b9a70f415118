"""Summaries, quality reports and response parsing equal their plain SQL statements."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same_rows, duck
from transitlens.plans import jobs, statements

QUERIES = [
    "on_time_performance", "delay_growth_by_route", "route_direction_durations", "terminal_usage",
    "day_type_comparison", "worst_trips_top_k", "stop_delay_by_hour", "slot_delay_heatmap",
    "delay_by_stop_sequence", "busiest_stops", "trip_completeness", "route_delay_percentiles",
    "headway_regularity", "bus_bunching_events", "segment_travel_times", "realtime_coverage", "route_scorecard",
    "conform_arrival_polls", "dedupe_arrival_polls", "feed_quality_report", "localize_polls",
    "route_stop_catalog", "route_latitude_extent", "stop_list_reconciliation", "stop_location_conflicts",
    "ingest_arrival_responses", "response_failure_rates", "vehicle_trip_assignments",
    "arrivals_for_listed_stops", "feed_row_counts", "ingest_route_stop_lists", "ingest_agency_stop_ids",
    "export_profile_csv", "export_trips_csv", "prediction_error_by_lead_time", "stop_dwell_times", "daily_on_time_trend",
    "buffer_time_index", "excess_wait_time", "headway_adherence",
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query", QUERIES)
def test_job_matches_sql(spark, data_dir, folder, query):
    tables = os.path.join(data_dir, folder)
    df = getattr(jobs, query)(spark, tables)
    assert_same_rows(df, duck(tables), statements.statement(query))
