"""Jobs of the reliability pipeline.

Each job takes a SparkSession and the folder holding the stored feed tables
(`arrival_polls.parquet`, `stop_places.parquet`, ...) and returns a lazy
DataFrame.  Intermediate results read more than once (runs, suggestions) are
written as tables under the session's shared folder so that later stages read
them instead of recomputing the lineage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.functions import clock
from transitlens.operators import departures, fleet, network, performance, profile, quality, rides, risk, sketches, slots, trips, visits
from transitlens.operators.lookups import route_names, small_side, stop_locations
from transitlens.plans import storage
from transitlens.sources import export, responses, stop_lists
from transitlens.sources.tables import POLL_FIELDS, FeedTables, stream_path


def _visits(spark: SparkSession, tables: str, routes: Sequence[str] | None = None, stops: DataFrame | None = None) -> DataFrame:
    t = FeedTables(spark, tables)
    return visits.stop_visits(t.arrival_polls, t.stop_places, t.route_labels, t.route_terminals, routes, stops)


def _materialize(spark: SparkSession, df: DataFrame, job: str, name: str,
                 partition_by: Sequence[str] = ()) -> DataFrame:
    path = storage.write_table(df, f"{storage.new_run_folder(spark, job)}/{name}", partition_by)
    return storage.read_written(spark, path, df.columns)


def _stored_visits(spark: SparkSession, tables: str, job: str, routes: Sequence[str] | None = None,
                   stops: DataFrame | None = None) -> DataFrame:
    """The stop visits written as a table, for jobs that read them more than once."""
    return _materialize(spark, _visits(spark, tables, routes, stops), job, "visits")


def _trips(spark: SparkSession, tables: str, job: str, routes: Sequence[str] | None = None) -> DataFrame:
    return _materialize(spark, trips.route_trips(_visits(spark, tables, routes)), job, "trips")


def stop_visits(spark: SparkSession, tables: str, routes: Sequence[str] | None = None) -> DataFrame:
    """Closest poll of every stop visit, labelled and in local time.

    The visits are written as a table partitioned by local service date.
    """
    v = _visits(spark, tables, routes).withColumn("service_date", F.to_date("scheduled_arrival"))
    path = storage.write_table(v, f"{storage.new_run_folder(spark, 'stop_visits')}/visits", ["service_date"])
    return storage.read_written(spark, path, list(visits.VISIT_COLUMNS))


def endpoint_visits(spark: SparkSession, tables: str, routes: Sequence[str] | None = None) -> DataFrame:
    """Located Start and Stop visits of each route, numbered in trip order."""
    return visits.endpoint_visits(_stored_visits(spark, tables, "endpoint_visits", routes))


def route_trips(spark: SparkSession, tables: str, routes: Sequence[str] | None = None) -> DataFrame:
    """Start-to-stop runs with durations, deviations and day type."""
    return trips.route_trips(_visits(spark, tables, routes)).select(*trips.TRIP_COLUMNS)


def trip_slot_assignment(spark: SparkSession, tables: str, routes: Sequence[str] | None = None) -> DataFrame:
    """Each run in every half-hour week slot whose one-hour window holds its scheduled end."""
    return slots.trip_slot_assignment(trips.route_trips(_visits(spark, tables, routes)))


def service_grid(spark: SparkSession, tables: str, routes: Sequence[str] | None = None) -> DataFrame:
    """Every route direction with runs x day of week x day slot."""
    t = FeedTables(spark, tables)
    return slots.service_grid(trips.route_trips(_visits(spark, tables, routes)), t.day_slots)


def travel_time_profile(spark: SparkSession, tables: str, routes: Sequence[str] | None = None) -> DataFrame:
    """Dense smoothed mean run time by route, direction, day type and slot."""
    t = FeedTables(spark, tables)
    return profile.travel_time_profile(trips.route_trips(_visits(spark, tables, routes)), t.day_slots)


def service_timetable(spark: SparkSession, tables: str, routes: Sequence[str] | None = None) -> DataFrame:
    """Distinct scheduled runs as times of day, day type from the service calendar."""
    t = FeedTables(spark, tables)
    runs = trips.route_trips(_visits(spark, tables, routes))
    cal = t.service_days.select(F.col("service_date").alias("_date"), F.col("day_of_week").alias("_dow"))
    joined = runs.join(small_side(cal), F.to_date("scheduled_start") == F.col("_date"), "left")
    return joined.select(
        clock.time_of_day(F.col("scheduled_start")).alias("start_tod"),
        clock.time_of_day(F.col("scheduled_end")).alias("scheduled_end_tod"),
        clock.time_of_day(F.col("actual_end")).alias("actual_end_tod"),
        "route_id", "route_direction",
        clock.day_type(F.col("_dow")).alias("day_type"),
        F.col("_dow").alias("day_of_week"),
    ).distinct()


def _suggestions(spark: SparkSession, tables: str, job: str,
                 routes: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    t = FeedTables(spark, tables)
    runs = _trips(spark, tables, job, routes)
    prof = profile.travel_time_profile(runs, t.day_slots)
    sugg = _materialize(spark, departures.suggest_departures(prof, runs), job, "suggestions")
    return sugg, runs


def suggest_departures(spark: SparkSession, tables: str, routes: Sequence[str] | None = None) -> DataFrame:
    """Latest-leaving scheduled bus per target slot, route, direction and day type."""
    sugg, _ = _suggestions(spark, tables, "suggest_departures", routes)
    return sugg


def departure_outcomes(spark: SparkSession, tables: str, routes: Sequence[str] | None = None) -> DataFrame:
    """Every observed arrival of every suggested bus, scored against its slot."""
    sugg, runs = _suggestions(spark, tables, "departure_outcomes", routes)
    return risk.departure_outcomes(sugg, runs)


def lateness_risk(spark: SparkSession, tables: str, routes: Sequence[str] | None = None,
                  count: str = "specified") -> DataFrame:
    """Late counts and fraction per suggestion and risk label; the risk table is written.

    `count` chooses which late arrivals a band counts (see `risk.band_conditions`).
    """
    sugg, runs = _suggestions(spark, tables, "lateness_risk", routes)
    out = risk.lateness_risk(sugg, runs, count)
    path = storage.write_table(out, f"{storage.new_run_folder(spark, 'lateness_risk')}/risk")
    return storage.read_written(spark, path, list(risk.RISK_COLUMNS))


def lateness_risk_tolerance(spark: SparkSession, tables: str, routes: Sequence[str] | None = None) -> DataFrame:
    """Suggested buses at least 15 or 20 minutes late, per suggestion."""
    sugg, runs = _suggestions(spark, tables, "lateness_risk_tolerance", routes)
    return risk.lateness_risk_tolerance(sugg, runs)


# ---------------------------------------------------------------- run and visit summaries


def on_time_performance(spark: SparkSession, tables: str, routes: Sequence[str] | None = None) -> DataFrame:
    """Share of runs on time at the final terminal (60 s early to 300 s late)."""
    return performance.on_time_performance(trips.route_trips(_visits(spark, tables, routes)))


def delay_growth_by_route(spark: SparkSession, tables: str, routes: Sequence[str] | None = None) -> DataFrame:
    """Delay gained between start and stop terminal per route, direction and day type."""
    return performance.delay_growth(trips.route_trips(_visits(spark, tables, routes)))


def route_direction_durations(spark: SparkSession, tables: str, routes: Sequence[str] | None = None) -> DataFrame:
    """Mean scheduled and actual run time and terminal deviations per route direction."""
    return performance.route_direction_durations(trips.route_trips(_visits(spark, tables, routes)))


def terminal_usage(spark: SparkSession, tables: str, routes: Sequence[str] | None = None) -> DataFrame:
    """How often runs end at each terminal of a route direction."""
    return performance.terminal_usage(trips.route_trips(_visits(spark, tables, routes)))


def day_type_comparison(spark: SparkSession, tables: str, routes: Sequence[str] | None = None) -> DataFrame:
    """Mean run time on weekdays, Saturdays and Sundays side by side."""
    return performance.day_type_comparison(trips.route_trips(_visits(spark, tables, routes)))


def worst_trips_top_k(spark: SparkSession, tables: str, k: int = 10,
                      routes: Sequence[str] | None = None) -> DataFrame:
    """The k most delayed runs of each route at the final terminal."""
    return performance.worst_trips(trips.route_trips(_visits(spark, tables, routes)), k)


def stop_delay_by_hour(spark: SparkSession, tables: str, routes: Sequence[str] | None = None) -> DataFrame:
    """Mean and worst deviation per route stop, day type and hour."""
    return performance.stop_delay_by_hour(_visits(spark, tables, routes))


def slot_delay_heatmap(spark: SparkSession, tables: str, routes: Sequence[str] | None = None) -> DataFrame:
    """Mean deviation and late share per route, weekday and half hour."""
    return performance.slot_delay_heatmap(_visits(spark, tables, routes))


def delay_by_stop_sequence(spark: SparkSession, tables: str, routes: Sequence[str] | None = None) -> DataFrame:
    """Mean deviation at each stop position of each route and headsign."""
    return performance.delay_by_stop_sequence(_visits(spark, tables, routes))


def busiest_stops(spark: SparkSession, tables: str, k: int = 20, routes: Sequence[str] | None = None) -> DataFrame:
    """The k stops with the most observed visits."""
    t = FeedTables(spark, tables)
    return performance.busiest_stops(_visits(spark, tables, routes), t.stop_places, k)


def trip_completeness(spark: SparkSession, tables: str, routes: Sequence[str] | None = None) -> DataFrame:
    """Observed stops of each run per service day."""
    return performance.trip_completeness(_visits(spark, tables, routes))


def route_delay_percentiles(spark: SparkSession, tables: str, routes: Sequence[str] | None = None) -> DataFrame:
    """Exact nearest-rank median, 90th and 95th percentile of deviation per route."""
    return performance.route_delay_percentiles(_visits(spark, tables, routes))


def buffer_time_index(spark: SparkSession, tables: str, routes: Sequence[str] | None = None) -> DataFrame:
    """Extra time to allow (95th percentile against mean run time) per route direction, day type and start slot."""
    return performance.buffer_time_index(trips.route_trips(_visits(spark, tables, routes)))


def excess_wait_time(spark: SparkSession, tables: str, routes: Sequence[str] | None = None) -> DataFrame:
    """Mean rider wait from actual against scheduled gaps per route stop, headsign and hour."""
    return performance.excess_wait_time(_visits(spark, tables, routes))


def headway_adherence(spark: SparkSession, tables: str, routes: Sequence[str] | None = None) -> DataFrame:
    """Share of gaps between consecutive buses within half the scheduled gap, and the bunched and gapped shares."""
    return performance.headway_adherence(_visits(spark, tables, routes))


def headway_regularity(spark: SparkSession, tables: str, routes: Sequence[str] | None = None) -> DataFrame:
    """Scheduled versus actual headways at each route stop."""
    return performance.headway_regularity(_visits(spark, tables, routes))


def bus_bunching_events(spark: SparkSession, tables: str, ratio: float = performance.BUNCHING_RATIO,
                        routes: Sequence[str] | None = None) -> DataFrame:
    """Consecutive buses arriving far closer together than scheduled."""
    return performance.bus_bunching(_visits(spark, tables, routes), ratio)


def segment_travel_times(spark: SparkSession, tables: str, routes: Sequence[str] | None = None) -> DataFrame:
    """Scheduled and actual travel time between consecutive stops of each route."""
    return performance.segment_travel_times(_stored_visits(spark, tables, "segment_travel_times", routes))


def realtime_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Share of polls with a real-time prediction per route and hour."""
    return performance.realtime_coverage(FeedTables(spark, tables).arrival_polls)


def route_scorecard(spark: SparkSession, tables: str, routes: Sequence[str] | None = None) -> DataFrame:
    """One summary row per route."""
    t = FeedTables(spark, tables)
    return performance.route_scorecard(t.arrival_polls, trips.route_trips(_visits(spark, tables, routes)), t.route_labels)


# ---------------------------------------------------------------- feed quality

def conform_arrival_polls(spark: SparkSession, tables: str) -> DataFrame:
    """Poll rows with a reject reason; clean rows and rejects are written as two tables."""
    checked = quality.conform_polls(FeedTables(spark, tables).arrival_polls)
    run = storage.new_run_folder(spark, "conform_arrival_polls")
    storage.write_table(checked.where(F.col("reason").isNull()).drop("reason"), f"{run}/observations")
    storage.write_table(checked.where(F.col("reason").isNotNull()), f"{run}/quarantine")
    clean = storage.read_written(spark, f"{run}/observations").withColumn("reason", F.lit(None).cast("string"))
    return clean.unionByName(storage.read_written(spark, f"{run}/quarantine"))


def dedupe_arrival_polls(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct poll row once with its number of copies."""
    return quality.dedupe_polls(FeedTables(spark, tables).arrival_polls)


def feed_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Polls, visits, missing values and repeats per route and service date."""
    return quality.feed_quality(FeedTables(spark, tables).arrival_polls)


def localize_polls(spark: SparkSession, tables: str) -> DataFrame:
    """Every poll with local timestamps and imputed predictions."""
    return quality.localize_polls(FeedTables(spark, tables).arrival_polls)


def headsign_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Differently spelled destination signs grouped under one normalised sign."""
    return quality.headsign_variants(FeedTables(spark, tables).arrival_polls)


def route_stop_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct located stops served by each route."""
    t = FeedTables(spark, tables)
    return quality.route_stop_catalog(t.arrival_polls, t.stop_places, t.route_labels)


def route_latitude_extent(spark: SparkSession, tables: str) -> DataFrame:
    """Southern and northern latitude bound of each route."""
    t = FeedTables(spark, tables)
    return quality.route_latitude_extent(t.arrival_polls, t.stop_places)


def stop_list_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Stops without location, listed but never polled, or polled but not listed."""
    t = FeedTables(spark, tables)
    return quality.stop_list_reconciliation(t.arrival_polls, t.route_stop_lists, t.stop_places)


def stop_location_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Stops listed more than once or without coordinates."""
    return quality.stop_location_conflicts(FeedTables(spark, tables).stop_places)


# ---------------------------------------------------------------- responses and stop lists

def ingest_arrival_responses(spark: SparkSession, tables: str) -> DataFrame:
    """Poll records parsed from stored responses; unreadable bodies quarantined.

    Records are written partitioned by local scheduled date, quarantined
    responses as their own table.
    """
    run = storage.new_run_folder(spark, "ingest_arrival_responses")
    # The bodies are parsed once; records and quarantine are read from the result.
    parsed = responses.parse_bodies(responses.distinct_responses(FeedTables(spark, tables).arrival_responses))
    parsed = storage.read_written(spark, storage.write_table(parsed, f"{run}/responses"))
    recs = responses.arrival_records(parsed).select(*responses.POLL_RECORD_COLUMNS)
    dated = recs.withColumn("scheduled_date", clock.local_date(clock.local_seconds("scheduled_arrival_time")))
    storage.write_table(dated, f"{run}/polls", ["scheduled_date"])
    storage.write_table(responses.quarantine(parsed), f"{run}/quarantine")
    return storage.read_written(spark, f"{run}/polls", list(responses.POLL_RECORD_COLUMNS))


def response_failure_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Per stop, requests that succeeded, were empty, had no data or were unreadable."""
    return responses.response_outcomes(FeedTables(spark, tables).arrival_responses)


def vehicle_trip_assignments(spark: SparkSession, tables: str) -> DataFrame:
    """Trips and routes each vehicle served per local day."""
    recs, _ = responses.ingest_responses(FeedTables(spark, tables).arrival_responses)
    return responses.vehicle_trips(recs)


def arrivals_for_listed_stops(spark: SparkSession, tables: str) -> DataFrame:
    """Parsed arrival records of stops named in the stored route stop lists."""
    t = FeedTables(spark, tables)
    recs, _ = responses.ingest_responses(t.arrival_responses)
    listed = stop_lists.listed_stop_ids(t.route_stop_lists)
    kept = recs.join(small_side(listed), "stop_id", "left_semi")
    return kept.select("response_id", "observed_at", "trip_id", "trip_headsign", "route_id", "stop_id",
                       "stop_sequence", "scheduled_arrival_time", "predicted_arrival_time",
                       "number_of_stops_away", "schedule_deviation")


def feed_row_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Stops listed, routes fetched, responses, records and polls."""
    t = FeedTables(spark, tables)
    return responses.row_counts(t.agency_stop_lists, t.route_stop_lists, t.arrival_responses, t.arrival_polls)


def ingest_route_stop_lists(spark: SparkSession, tables: str) -> DataFrame:
    """One row per listed stop of every route response; the stops are also written as a CSV."""
    rows = stop_lists.route_stops(FeedTables(spark, tables).route_stop_lists)
    stop_lists.write_stops_csv(rows, f"{storage.new_run_folder(spark, 'ingest_route_stop_lists')}/stops_csv")
    return rows


def ingest_agency_stop_ids(spark: SparkSession, tables: str) -> DataFrame:
    """One row per stop id mentioned by the agency responses; also written as a CSV."""
    rows = stop_lists.agency_stops(FeedTables(spark, tables).agency_stop_lists)
    stop_lists.write_stops_csv(rows, f"{storage.new_run_folder(spark, 'ingest_agency_stop_ids')}/stops_csv")
    return rows


# ---------------------------------------------------------------- exports

def export_profile_csv(spark: SparkSession, tables: str, routes: Sequence[str] | None = None) -> DataFrame:
    """Profile with the slot as text, written as one headed CSV sorted by route, direction, slot."""
    t = FeedTables(spark, tables)
    prof = profile.travel_time_profile(_trips(spark, tables, "export_profile_csv", routes), t.day_slots)
    path = export.write_profile_csv(prof, f"{storage.new_run_folder(spark, 'export_profile_csv')}/profile_csv")
    return spark.read.schema(
        "route_id string, route_direction int, day_type string, slot_tod int, slot_time string, slot_hhmm int, "
        "trip_headsign string, scheduled_avg double, actual_avg double").options(**export.CSV_OPTIONS).csv(path)


def export_trips_csv(spark: SparkSession, tables: str, routes: Sequence[str] | None = None) -> DataFrame:
    """All runs written as a headed CSV ordered by direction and scheduled start."""
    runs = _trips(spark, tables, "export_trips_csv", routes)
    cols = ["route_id", "trip_id", "trip_headsign", "route_direction", "start_stop_id", "end_stop_id",
            "scheduled_start", "scheduled_end", "actual_start", "actual_end", "scheduled_min", "actual_min",
            "day_type"]
    export.write_trips_csv(runs.select(*cols), f"{storage.new_run_folder(spark, 'export_trips_csv')}/trips_csv")
    return runs.select(*cols)


# ---------------------------------------------------------------- approximate summaries

def approx_route_delay_quantiles(spark: SparkSession, tables: str, routes: Sequence[str] | None = None) -> DataFrame:
    """Approximate median, 90th and 95th percentile of deviation per route, one pass."""
    q = sketches.approx_quantiles(_visits(spark, tables, routes), "route_id", "schedule_deviation")
    return q.select("route_id", "visits", *[F.col(c).cast("int").alias(c) for c in ("p50", "p90", "p95")])


def approx_distinct_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Exact polls and approximate distinct trips, stops and visits per route."""
    return sketches.approx_distinct_per_route(FeedTables(spark, tables).arrival_polls)


def approx_top_stops_by_polls(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """The most-polled stops from one bounded-memory pass."""
    hh = sketches.heavy_hitters(FeedTables(spark, tables).arrival_polls, "stop_id", k)
    return hh.select("stop_id", F.col("est_count").alias("est_polls"))


def prediction_error_by_lead_time(spark: SparkSession, tables: str) -> DataFrame:
    """How far real-time predictions miss the final estimate, by route and lead time."""
    return performance.prediction_error_by_lead_time(FeedTables(spark, tables).arrival_polls)


# ---------------------------------------------------------------- stored tables kept current

def merge_arrival_polls(spark: SparkSession, tables: str) -> DataFrame:
    """Visits table built from the earlier half of the polls, then the later half merged in place."""
    from transitlens.plans import merge
    t = FeedTables(spark, tables)
    polls = t.arrival_polls
    run = storage.new_run_folder(spark, "merge_arrival_polls")
    median = merge.median_observed_at(polls).first()[0]
    earlier = polls.where(F.col("observed_at") < F.lit(median))
    later = polls.where(~(F.col("observed_at") < F.lit(median)))
    table = merge.create_visits_table(earlier, f"{run}/visits", t.stop_places, t.route_labels, t.route_terminals)
    merge.merge_polls(spark, table, later, t.stop_places, t.route_labels, t.route_terminals, f"{run}/staging")
    return storage.read_written(spark, table, list(visits.VISIT_COLUMNS))


def reliability_refresh(spark: SparkSession, tables: str, output: str | None = None,
                        routes: Sequence[str] | None = None) -> DataFrame:
    """Whole job from stored responses and polls to the risk table, resumable after a stop."""
    from transitlens.plans import refresh
    return refresh.run(spark, tables, output, routes)


# ---------------------------------------------------------------- streams over the stored tables

def _stream_folders(spark: SparkSession, job: str) -> tuple[str, str]:
    run = storage.new_run_folder(spark, job)
    return f"{run}/output", f"{run}/checkpoints"


def stream_dedupe_polls(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the polls and pass each distinct row once into an append-only table."""
    from transitlens.streaming import polls as ps
    out, ck = _stream_folders(spark, "stream_dedupe_polls")
    ps.run_to_end(ps.dedupe_stream(ps.poll_stream(spark, stream_path(tables, "arrival_polls")), out, f"{ck}/dedupe"))
    return spark.read.parquet(out)


def stream_route_delay_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Quarter-hour mean deviation per route, kept current as polls stream in."""
    from transitlens.streaming import polls as ps
    from transitlens.streaming.batches import BatchTable
    out, ck = _stream_folders(spark, "stream_route_delay_windows")
    log = BatchTable(spark, f"{out}/windows", ps.DELAY_WINDOW_KEY)
    ps.run_to_end(ps.delay_windows_stream(ps.poll_stream(spark, stream_path(tables, "arrival_polls")), log, f"{ck}/windows"))
    return log.current(ps.DELAY_WINDOW_SCHEMA)


def stream_late_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Route quarter hours where many distinct visits run over five minutes late."""
    from transitlens.streaming import polls as ps
    from transitlens.streaming.batches import BatchTable
    out, ck = _stream_folders(spark, "stream_late_alerts")
    seen = BatchTable(spark, f"{out}/visits", ps.WINDOW_VISIT_KEY)
    emitted = BatchTable(spark, f"{out}/alerts", ps.DELAY_WINDOW_KEY)
    polls = ps.poll_stream(spark, stream_path(tables, "arrival_polls"))
    ps.run_to_end(ps.late_alerts_stream(polls, seen, emitted, f"{ck}/visits"))
    return ps.late_alerts(seen.current(ps.WINDOW_VISIT_SCHEMA))


def stream_feed_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Per-route, per-day feed quality counts kept current as polls stream in."""
    from transitlens.streaming import polls as ps
    from transitlens.streaming.batches import BatchTable
    out, ck = _stream_folders(spark, "stream_feed_quality")
    key = list(ps.QUALITY_KEY)
    counts = BatchTable(spark, f"{out}/counts", key)
    visit_n = BatchTable(spark, f"{out}/visits", key)
    rows_n = BatchTable(spark, f"{out}/rows", key)

    def src():
        return ps.poll_stream(spark, stream_path(tables, "arrival_polls"))

    ps.run_to_end(ps.quality_counts_stream(src(), counts, f"{ck}/counts"),
                  ps.distinct_count_stream(src(), ps.VISIT_FIELDS, visit_n, f"{ck}/visits"),
                  ps.distinct_count_stream(src(), POLL_FIELDS, rows_n, f"{ck}/rows"))
    return ps.quality_table(counts.current(ps.QUALITY_COUNTS_SCHEMA),
                            visit_n.current(ps.DISTINCT_SCHEMA),
                            rows_n.current(ps.DISTINCT_SCHEMA))


def stream_stop_visits(spark: SparkSession, tables: str) -> DataFrame:
    """Closest poll of every stop visit, kept current as polls stream in."""
    from transitlens.streaming import polls as ps
    from transitlens.streaming.batches import BatchTable
    t = FeedTables(spark, tables)
    out, ck = _stream_folders(spark, "stream_stop_visits")
    log = BatchTable(spark, f"{out}/visits", list(visits.VISIT_KEY))
    ps.run_to_end(ps.visits_stream(ps.poll_stream(spark, stream_path(tables, "arrival_polls")), log, f"{ck}/visits",
                                   t.stop_places, t.route_labels, t.route_terminals))
    schema = _visits(spark, tables).select(*visits.VISIT_COLUMNS).schema
    from pyspark.sql import types as T
    schema = schema.add("scheduled_arrival_time", T.LongType()).add("batch_id", T.LongType())
    return log.current(schema).select(*visits.VISIT_COLUMNS)


def ingest_responses_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Arrival records parsed from responses as they land, exactly once across restarts."""
    from transitlens.streaming import responses as rs
    from transitlens.streaming.batches import BatchTable
    out, ck = _stream_folders(spark, "ingest_responses_stream")
    records = BatchTable(spark, f"{out}/records", ["response_id"])
    bad = BatchTable(spark, f"{out}/quarantine", ["response_id"])
    rs_stream = rs.response_stream(spark, stream_path(tables, "arrival_responses"))
    from transitlens.streaming.polls import run_to_end
    run_to_end(rs.ingest_stream(rs_stream, records, bad, f"{ck}/responses"))
    return rs.all_records(records)


# ---------------------------------------------------------------- the stop network

def stop_network_components(spark: SparkSession, tables: str, routes: Sequence[str] | None = None) -> DataFrame:
    """Stops grouped into connected networks linked by consecutive stops of observed runs."""
    from transitlens.operators import graph
    seg = performance.segments(_stored_visits(spark, tables, "stop_network_components", routes))
    edges = seg.select(F.col("from_stop_id").alias("a"), F.col("to_stop_id").alias("b")).distinct()
    cc = graph.connected_components(edges)
    return cc.select(F.col("node").alias("stop_id"), "component", "component_size")


def earliest_arrival_reachability(spark: SparkSession, tables: str, origin: str | None = None,
                                  start: str | None = None, transfer_sec: int = 0,
                                  routes: Sequence[str] | None = None) -> DataFrame:
    """Earliest observed arrival at every stop reachable from `origin` after `start`.

    `start` is a local timestamp text (yyyy-MM-dd HH:mm:ss).  Without them the
    origin is the stop with the most visits (ties by id) and the start its
    first scheduled arrival, so the run covers the whole feed.
    """
    from transitlens.operators import graph
    v = _stored_visits(spark, tables, "earliest_arrival_reachability", routes)
    if origin is None:
        origin = (v.groupBy("stop_id").agg(F.count(F.lit(1)).alias("n"))
                  .orderBy(F.col("n").desc(), F.col("stop_id")).first()["stop_id"])
    if start is None:
        start_sec = v.where(F.col("stop_id") == origin).agg(F.min(clock.ntz_seconds(F.col("scheduled_arrival")))).first()[0]
    else:
        start_sec = spark.range(1).select(clock.ntz_seconds(F.lit(start).cast("timestamp_ntz"))).first()[0]
    conns = graph.trip_connections(performance.segments(v))
    out = graph.earliest_arrival(conns, origin, start_sec, transfer_sec)
    return out.select("stop_id", clock.seconds_to_ntz(F.col("arrival_sec")).alias("earliest_arrival"),
                      F.col("legs").cast("int").alias("legs"))


# ---------------------------------------------------------------- learned models

def arrival_delay_model(spark: SparkSession, tables: str, routes: Sequence[str] | None = None) -> DataFrame:
    """Final-terminal delay forecast by route, direction, day type and slot, scored on the last service day."""
    from transitlens.operators import models
    return models.arrival_delay_model(trips.route_trips(_visits(spark, tables, routes)))


def prediction_bias_correction(spark: SparkSession, tables: str) -> DataFrame:
    """Per-route, per-lead correction of real-time predictions, learned before and applied on the last day."""
    from transitlens.operators import models
    errors = performance.prediction_errors(FeedTables(spark, tables).arrival_polls)
    return models.prediction_bias_correction(errors)


def stream_trip_pairing(spark: SparkSession, tables: str) -> DataFrame:
    """Runs emitted from the poll stream as soon as their Stop terminal visit is settled."""
    from transitlens.streaming import polls as ps
    from transitlens.streaming.batches import BatchTable
    t = FeedTables(spark, tables)
    out, ck = _stream_folders(spark, "stream_trip_pairing")
    ends = BatchTable(spark, f"{out}/endpoints", list(ps.ENDPOINT_KEY))
    runs = BatchTable(spark, f"{out}/runs", list(ps.RUN_KEY))
    ps.run_to_end(ps.trip_pairing_stream(ps.poll_stream(spark, stream_path(tables, "arrival_polls")), ends, runs,
                                         f"{ck}/runs", t.stop_places, t.route_labels, t.route_terminals))
    schema = trips.route_trips(_visits(spark, tables)).select(*trips.TRIP_COLUMNS).schema.add("batch_id", "long")
    return runs.all_rows(schema).select(*trips.TRIP_COLUMNS)


def stop_dwell_times(spark: SparkSession, tables: str, routes: Sequence[str] | None = None) -> DataFrame:
    """Scheduled versus actual dwell time at each route stop."""
    return performance.stop_dwell_times(_visits(spark, tables, routes))


def daily_on_time_trend(spark: SparkSession, tables: str, routes: Sequence[str] | None = None) -> DataFrame:
    """On-time share of each route direction per service date, to show reliability over time."""
    return performance.daily_on_time_trend(trips.route_trips(_visits(spark, tables, routes)))


# ---------------------------------------------------------------- what riders meet

def unobserved_runs(spark: SparkSession, tables: str, routes: Sequence[str] | None = None) -> DataFrame:
    """Scheduled runs that never showed up in the feed on a day they were due."""
    return rides.unobserved_runs(FeedTables(spark, tables).arrival_polls, routes)


def missed_transfers(spark: SparkSession, tables: str, max_wait_sec: int = 900) -> DataFrame:
    """How often a change between two routes fails because the first bus came late."""
    return rides.missed_transfers(_stored_visits(spark, tables, "missed_transfers"), max_wait_sec)


def route_alternatives(spark: SparkSession, tables: str, routes: Sequence[str] | None = None) -> DataFrame:
    """Routes linking the same two stops, ranked by reliable ride time."""
    t = FeedTables(spark, tables)
    # The order of stops is told by the polls as well; it is stored because it is read twice.
    order = visits.filter_routes(t.arrival_polls, routes).select("route_id", "trip_headsign", "stop_id", "stop_sequence").distinct()
    order = _materialize(spark, order, "route_alternatives", "stop_order")
    # Stored, so that its true size decides whether it is broadcast.
    stops = _materialize(spark, rides.stops_with_choice(order), "route_alternatives", "stops_with_choice")
    v = _stored_visits(spark, tables, "route_alternatives", routes, stops)
    return rides.route_alternatives(v, t.route_labels)


def run_positions_by_minute(spark: SparkSession, tables: str, routes: Sequence[str] | None = None,
                            max_gap_sec: int = 600) -> DataFrame:
    """Where each bus was along its trip at every full minute."""
    return rides.run_positions_by_minute(FeedTables(spark, tables).arrival_polls, routes, max_gap_sec)


def backtest_suggestions(spark: SparkSession, tables: str, routes: Sequence[str] | None = None) -> DataFrame:
    """Suggested buses from all earlier days, checked against the runs of the last service day."""
    runs = _trips(spark, tables, "backtest_suggestions", routes)
    return rides.backtest_suggestions(runs, FeedTables(spark, tables).day_slots)


def current_arrivals_for_saved_stops(spark: SparkSession, tables: str, stops_csv: str | None = None) -> DataFrame:
    """Arrivals in the latest readable response of every stop named in a saved stop-list CSV.

    Without `stops_csv` the stored route stop lists are exported and read. The
    arrivals are also saved as a headed CSV.
    """
    t, run = FeedTables(spark, tables), storage.new_run_folder(spark, "current_arrivals_for_saved_stops")
    if stops_csv is None:
        stops_csv = stop_lists.write_stops_csv(stop_lists.route_stops(t.route_stop_lists), f"{run}/stops_csv")
    arrivals = responses.current_arrivals(t.arrival_responses, stop_lists.read_stops_csv(spark, stops_csv))
    arrivals = storage.read_written(spark, storage.write_table(arrivals, f"{run}/arrivals"))
    arrivals.write.mode("overwrite").options(**export.CSV_OPTIONS).csv(f"{run}/arrivals_csv")
    return arrivals


# ---------------------------------------------------------------- the network and its fleet

def walking_transfers(spark: SparkSession, tables: str, max_walk_m: float = network.MAX_WALK_M,
                      walk_speed: float = network.WALK_SPEED) -> DataFrame:
    """Pairs of stops within walking distance, for changing buses between them."""
    return network.walking_transfers(FeedTables(spark, tables).stop_places, max_walk_m, walk_speed)


def infer_route_terminals(spark: SparkSession, tables: str, routes: Sequence[str] | None = None,
                          min_share: float = 0.05) -> DataFrame:
    """Start and stop terminals of each route as the feed shows them, for routes that nobody labelled."""
    t = FeedTables(spark, tables)
    return network.infer_route_terminals(t.arrival_polls, t.stop_places, routes, min_share)


def rebuild_timetable(spark: SparkSession, tables: str, routes: Sequence[str] | None = None) -> DataFrame:
    """Stop times behind the feed; also written, with routes, stops, trips and service days, for journey planners."""
    t, folder = FeedTables(spark, tables), storage.new_run_folder(spark, "rebuild_timetable")
    times = network.rebuild_timetable(t.arrival_polls, routes)
    times = storage.read_written(spark, storage.write_table(times, f"{folder}/stop_times"), times.columns)
    trip = ["route_id", "trip_id"]
    days = ["weekday", "saturday", "sunday"]
    service = F.concat(*days).alias("service_id")
    used = lambda key: times.select(key).distinct()
    storage.write_table(times.select(*trip, service).distinct(), f"{folder}/trips")
    storage.write_table(times.select(service, *days).distinct(), f"{folder}/service_days")
    storage.write_table(used("route_id").join(small_side(route_names(t.route_labels)), "route_id", "left"), f"{folder}/routes")
    storage.write_table(used("stop_id").join(small_side(stop_locations(t.stop_places)), "stop_id", "left"), f"{folder}/stops")
    return times


def day_journeys(spark: SparkSession, tables: str, service_date: dt.date | None = None, destination: str | None = None) -> DataFrame:
    """A day's worthwhile journeys to one stop from every other, with changes and short walks."""
    t = FeedTables(spark, tables)
    return network.day_journeys(t.arrival_polls, network.walking_transfers(t.stop_places), service_date, destination)


def buses_needed(spark: SparkSession, tables: str, routes: Sequence[str] | None = None, layover_sec: int = 300) -> DataFrame:
    """The fewest buses for each route's runs of a day, by the timetable and as the runs really ended."""
    return fleet.buses_needed(trips.route_trips(_visits(spark, tables, routes)), layover_sec)


def delay_periods(spark: SparkSession, tables: str, routes: Sequence[str] | None = None, penalty: float = 3.0) -> DataFrame:
    """Periods of steady final delay of each route, to see when its punctuality changed for good."""
    return fleet.delay_periods(_trips(spark, tables, "delay_periods", routes), penalty)
