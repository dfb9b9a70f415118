"""Streams resume from their checkpoint without loss or repeats and absorb late rows; merges are idempotent."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests import builders
from tests.compare import assert_same_rows, duck
from transitlens.plans import jobs, statements, storage
from transitlens.sources.tables import FeedTables
from transitlens.streaming import polls as ps
from transitlens.streaming.batches import BatchTable


def _land(src: str, folder: str, parts: int, first: int | None = None, reverse: bool = True) -> None:
    """Write the polls as `parts` files; reversed, the rows arrive latest first (all of them late)."""
    table = pq.read_table(src)
    if reverse:
        table = table.take(list(range(table.num_rows - 1, -1, -1)))
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts if first is None else first):
        target = os.path.join(folder, f"part-{i:03d}.parquet")
        if not os.path.exists(target):
            pq.write_table(table.slice(i * step, step), target)


def test_dedupe_stream_restart(spark, data_dir, scratch_dir):
    tables = os.path.join(data_dir, "odd")
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    src = os.path.join(tables, "arrival_polls.parquet")
    _land(src, landing, 3, first=1)
    ps.run_to_end(ps.dedupe_stream(ps.poll_stream(spark, landing), out, ck))
    _land(src, landing, 3)
    ps.run_to_end(ps.dedupe_stream(ps.poll_stream(spark, landing), out, ck))
    assert_same_rows(spark.read.parquet(out), duck(tables), statements.statement("stream_dedupe_polls"))


def test_trip_pairing_stream_emits_settled_runs_once(spark, data_dir, scratch_dir):
    from pyspark.sql import functions as F

    from transitlens.operators import trips
    tables = os.path.join(data_dir, "odd")
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    _land(os.path.join(tables, "arrival_polls.parquet"), landing, 3, reverse=False)
    t = FeedTables(spark, tables)
    ends = BatchTable(spark, os.path.join(scratch_dir, "ends"), list(ps.ENDPOINT_KEY))
    runs = BatchTable(spark, os.path.join(scratch_dir, "runs"), list(ps.RUN_KEY))
    ps.run_to_end(ps.trip_pairing_stream(ps.poll_stream(spark, landing, max_files_per_trigger=1), ends, runs,
                                         os.path.join(scratch_dir, "ck"), t.stop_places, t.route_labels,
                                         t.route_terminals))
    schema = trips.route_trips(jobs._visits(spark, tables)).select(*trips.TRIP_COLUMNS).schema.add("batch_id", "long")
    emitted = runs.all_rows(schema).select(*trips.TRIP_COLUMNS)
    assert emitted.count() == emitted.dropDuplicates(list(ps.RUN_KEY)).count()
    # Every run is emitted whose Stop visit a poll saw passed, or whose expected end lies over half an hour back.
    polls = spark.read.parquet(os.path.join(tables, "arrival_polls.parquet"))
    feed_end = polls.agg((F.max("observed_at") / 1000 - 7 * 3600)).first()[0]
    end = F.unix_seconds(F.greatest("scheduled_end", "actual_end").cast("string").cast("timestamp"))
    batch = trips.route_trips(jobs._visits(spark, tables))
    utc = spark.sql("select unix_seconds(timestamp'2025-09-08 00:00:00') - 1757289600").first()[0]
    over = batch.where(end - utc + ps.GRACE_SEC <= feed_end)
    key = list(ps.RUN_KEY)
    assert over.count() >= 0.9 * batch.count()
    assert over.select(*key).exceptAll(emitted.select(*key)).count() == 0
    # A run is never taken back, so a late visit that re-pairs its trip afterwards leaves the earlier run behind.
    assert emitted.select(*key).exceptAll(batch.select(*key)).count() <= 0.25 * batch.count()


def test_trip_pairing_stream_keeps_terminal_visits_only(spark, scratch_dir):
    from transitlens.operators import trips
    landing, day = os.path.join(scratch_dir, "landing"), "2025-09-08"
    ends = [dict(stop_id=stop, scheduled_arrival_time=builders.local_ms(f"{day} {at}"), number_of_stops_away=1,
                 observed_at=builders.local_ms(f"{day} 08:00:00")) for stop, at in (("s1", "08:05:00"), ("s2", "08:30:00"))]
    # Only polls of other stops, made up for the test, tell that the feed is half an hour past the end of the run.
    between = [dict(stop_id="s3", scheduled_arrival_time=builders.local_ms(f"{day} 09:00:00") + 1000 * i,
                    observed_at=builders.local_ms(f"{day} 09:00:00") + 1000 * i) for i in range(300)]
    builders.polls(spark, ends + between).write.parquet(landing)
    places, labels, terminals = builders.lookups(spark, [("r1", "s1", "Start - South"), ("r1", "s2", "Stop - South")])
    runs = BatchTable(spark, os.path.join(scratch_dir, "runs"), list(ps.RUN_KEY))
    query = ps.trip_pairing_stream(ps.poll_stream(spark, landing), BatchTable(spark, os.path.join(scratch_dir, "ends"), list(ps.ENDPOINT_KEY)),
                                   runs, os.path.join(scratch_dir, "ck"), places, labels, terminals)
    ps.run_to_end(query)
    schema = trips.pair_trips(jobs.visits.stop_visits(builders.polls(spark, ends), places, labels, terminals)).schema.add("batch_id", "long")
    assert [(r.start_stop_id, r.end_stop_id) for r in runs.all_rows(schema).collect()] == [("s1", "s2")]
    # Two terminal visits, and the time of all other polls of that hour.
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]) == 3


def test_alerts_are_raised_per_batch_and_once(spark, data_dir, scratch_dir):
    tables = os.path.join(data_dir, "odd")
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    seen = BatchTable(spark, os.path.join(scratch_dir, "visits"), ps.WINDOW_VISIT_KEY)
    emitted = BatchTable(spark, os.path.join(scratch_dir, "alerts"), ps.DELAY_WINDOW_KEY)
    raised = []
    for files in (1, 3):  # a restart from the checkpoint
        _land(os.path.join(tables, "arrival_polls.parquet"), landing, 3, first=files, reverse=False)
        ps.run_to_end(ps.late_alerts_stream(ps.poll_stream(spark, landing, max_files_per_trigger=1), seen, emitted,
                                            os.path.join(scratch_dir, "ck")))
        raised.append(emitted.all_rows("route_id string").checkpoint())
    alerts = ps.late_alerts(seen.current(ps.WINDOW_VISIT_SCHEMA))
    assert_same_rows(alerts, duck(tables), statements.statement("stream_late_alerts"))
    key = list(ps.DELAY_WINDOW_KEY)
    assert 0 < raised[0].count() < raised[1].count() == raised[1].select(*key).distinct().count()
    assert alerts.select(*key).exceptAll(raised[1].select(*key)).count() == 0


@pytest.fixture(scope="module")
def in_parts(spark, data_dir):
    """The smallest feed with the streamed tables as folders: two newer files, then one a month older."""
    source, folder = os.path.join(data_dir, "sf0.001"), tempfile.mkdtemp(prefix="transitlens-parts-")
    for name in os.listdir(source):
        if name not in ("arrival_polls.parquet", "arrival_responses.parquet"):
            os.symlink(os.path.join(source, name), os.path.join(folder, name))
    month = 30 * 86400
    polls, responses = (pq.read_table(os.path.join(source, f"{n}.parquet")) for n in ("arrival_polls", "arrival_responses"))
    older = {c: pc.subtract(polls[c], month * 1000) for c in ("observed_at", "scheduled_arrival_time", "scheduled_departure_time")}
    old_polls = polls
    for c, values in older.items():
        old_polls = old_polls.set_column(polls.schema.get_field_index(c), c, values)
    at = responses.schema.get_field_index("requested_at")
    old_responses = responses.set_column(at, responses.schema.field(at), pc.subtract(responses["requested_at"], dt.timedelta(seconds=month)).cast(responses.schema.field(at).type))
    old_responses = old_responses.set_column(0, "response_id", pc.add(responses["response_id"], 1_000_000))
    for name, new, old in (("arrival_polls", polls, old_polls), ("arrival_responses", responses, old_responses)):
        target = os.path.join(folder, f"{name}.parquet")
        os.makedirs(target)
        half = new.num_rows // 2
        for i, part in enumerate((new.slice(0, half), new.slice(half), old)):
            pq.write_table(part, os.path.join(target, f"part-{i}.parquet"))
            os.utime(os.path.join(target, f"part-{i}.parquet"), (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


def test_streams_read_folders_and_keep_old_rows(spark, in_parts, monkeypatch):
    one_file = ps.poll_stream
    monkeypatch.setattr(ps, "poll_stream", lambda spark, path: one_file(spark, path, max_files_per_trigger=1))
    quality, batch = jobs.stream_feed_quality(spark, in_parts), jobs.feed_quality_report(spark, in_parts)
    assert batch.count() > 0 and quality.select(batch.columns).exceptAll(batch).count() == batch.exceptAll(quality.select(batch.columns)).count() == 0
    columns = ["response_id", "observed_at", "trip_id", "stop_id", "scheduled_arrival_time"]
    records, all_records = jobs.ingest_responses_stream(spark, in_parts), jobs.ingest_arrival_responses(spark, in_parts)
    assert records.select(columns).exceptAll(all_records.select(columns)).count() == 0
    assert records.count() == all_records.count() > 0
    distinct = jobs.stream_dedupe_polls(spark, in_parts)
    assert distinct.count() == jobs.dedupe_arrival_polls(spark, in_parts).count()


def test_partitioned_writes_make_few_files(spark, scratch_dir):
    rows = spark.range(0, 20_000, numPartitions=40).selectExpr("id", "cast(id % 7 as int) as day")
    path = storage.write_table(rows, os.path.join(scratch_dir, "by_day"), ["day"])
    days = [d for d in os.listdir(path) if d.startswith("day=")]
    assert len(days) == 7
    assert all(len([f for f in os.listdir(os.path.join(path, d)) if f.endswith(".parquet")]) <= 2 for d in days)


def test_jobs_for_chosen_routes(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    every = jobs.route_trips(spark, tables)
    route = every.groupBy("route_id").count().orderBy("count", "route_id").first().route_id
    chosen = jobs.route_trips(spark, tables, routes=[route])
    assert chosen.count() == every.where(every.route_id == route).count() > 0
    assert f"EqualTo(route_id,{route})" in chosen._jdf.queryExecution().toString() or f"In(route_id, [{route}])" in chosen._jdf.queryExecution().toString()


def test_latest_rows_of_a_batch_table(spark, scratch_dir):
    schema = "k string, v long"
    table = BatchTable(spark, os.path.join(scratch_dir, "state"), ["k"])
    assert table.current(f"{schema}, batch_id long").count() == 0
    batches = [[("a", 1), ("b", 1), (None, 7)], [("a", 99), ("d", 5)], [], [("b", 3), ("c", 1)]]
    for n, rows in enumerate(batches):
        table.writer()(spark.createDataFrame(rows, schema), n)
    table.writer()(spark.createDataFrame([("a", 2)], schema), 1)  # runs again after a restart, with another result
    assert {tuple(r) for r in table.current(schema).collect()} == {("a", 2), ("b", 3), ("c", 1), (None, 7)}
    assert {tuple(r) for r in table.current(schema, spark.createDataFrame([("b",)], "k string")).collect()} == {("b", 3)}
    assert table.all_rows(schema).count() == 6
