"""Physical plans: no nested-loop or Cartesian joins, no Python on the data path, filters reach the scan."""

from __future__ import annotations

import os

import pytest

from transitlens.operators import visits
from transitlens.plans import jobs
from transitlens.sources.tables import FeedTables

FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")
JOBS = ["endpoint_visits", "route_trips", "travel_time_profile", "service_grid", "trip_slot_assignment",
        "on_time_performance", "headway_regularity", "segment_travel_times", "route_delay_percentiles",
        "feed_quality_report", "prediction_error_by_lead_time", "stop_list_reconciliation", "realtime_coverage",
        "response_failure_rates", "route_scorecard", "buffer_time_index", "excess_wait_time", "headway_adherence",
        "daily_on_time_trend", "stop_dwell_times"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS)
def test_no_forbidden_operators(spark, data_dir, job):
    plan = _plan(getattr(jobs, job)(spark, os.path.join(data_dir, "sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, op


def test_risk_plan_after_materialized_runs(spark, data_dir):
    plan = _plan(jobs.lateness_risk(spark, os.path.join(data_dir, "sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan


def test_route_filter_and_group_limit_reach_the_scan(spark, data_dir):
    t = FeedTables(spark, os.path.join(data_dir, "sf0.001"))
    v = visits.stop_visits(t.arrival_polls, t.stop_places, t.route_labels, t.route_terminals, routes=["1_100045"])
    plan = v._jdf.queryExecution().executedPlan().toString() + v._jdf.queryExecution().optimizedPlan().toString()
    formatted = v._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "EqualTo(route_id,1_100045)" in formatted
    assert "WindowGroupLimit" in formatted or "WindowGroupLimit" in plan


def test_stop_filter_comes_before_the_sort_for_closest_polls(spark, data_dir):
    t = FeedTables(spark, os.path.join(data_dir, "sf0.001"))
    stops = t.route_terminals.select("route_id", "stop_id")
    v = visits.stop_visits(t.arrival_polls, t.stop_places, t.route_labels, t.route_terminals, stops=stops)
    plan = v._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("WindowGroupLimit") < plan.index("Join LeftSemi")  # what is printed later runs earlier
