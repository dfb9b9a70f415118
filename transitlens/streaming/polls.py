"""Streams over poll files landing in a folder.

Each job reads the folder as a file stream with the declared poll schema,
keeps its state in Spark's state store under a checkpoint folder (so a
restart resumes exactly where it stopped) and appends its results batch by
batch to a table (`batches.BatchTable`).  Where polls can arrive up to
ten days late, a watermark on the event time lets state for older keys be
dropped; where they can arrive at any time, the state is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlens.functions import clock
from transitlens.operators import visits
from transitlens.operators.lookups import small_side, stop_locations, terminal_roles
from transitlens.sources.tables import POLL_FIELDS, POLL_SCHEMA
from transitlens.streaming.batches import BATCH, BatchTable

LATENESS = "10 days"
# Scheduled times run ahead of the polls that report them, so visits get two days more.
VISIT_LATENESS = "12 days"
WINDOW_SEC = 900
LATE_SEC = 300
MIN_VISITS = 5
LATE_SHARE = 0.5


def poll_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Poll files of `folder` (matching `file_glob`) as a stream, in file arrival order."""
    r = spark.readStream.schema(POLL_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(folder)


def _event_time(ms_col: str) -> F.Column:
    """Event time on the local clock, so that event-time days are local service days.

    Used for watermarks and state windows only and never shown.
    """
    return F.timestamp_seconds(clock.local_seconds(ms_col))


def run_to_end(*queries) -> None:
    """Wait for available-now queries (started together, so they share the executors) and surface any error."""
    for query in queries:
        query.awaitTermination()
    for query in queries:
        if query.exception() is not None:
            raise query.exception()


# ---------------------------------------------------------------- distinct polls

def dedupe_stream(polls: DataFrame, out: str, checkpoint: str):
    """Pass each distinct poll row once, however late its copies arrive (append-only file sink)."""
    return (polls.dropDuplicates(POLL_FIELDS).writeStream.format("parquet").option("path", out)
            .option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True).start())


# ---------------------------------------------------------------- quarter-hour delay windows

def window_start(observed_ms: str = "observed_at") -> F.Column:
    """Local time of the poll rounded down to a quarter hour."""
    sec = clock.local_seconds(observed_ms)
    return clock.seconds_to_ntz(sec - F.pmod(sec, F.lit(WINDOW_SEC)))


DELAY_WINDOW_KEY = ("route_id", "window_start")
DELAY_WINDOW_SCHEMA = T.StructType([
    T.StructField("route_id", T.StringType()), T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("polls", T.LongType()), T.StructField("mean_deviation_sec", T.DoubleType()),
    T.StructField("zero_predictions", T.LongType()), T.StructField(BATCH, T.LongType())])


def delay_windows_stream(polls: DataFrame, log: BatchTable, checkpoint: str):
    """Polls, mean deviation and zero predictions per route and quarter hour, updated per batch."""
    p = (polls.withColumn("_event", _event_time("observed_at")).withWatermark("_event", LATENESS)
         .withColumn("window_start", window_start()))
    agg = p.groupBy("route_id", "window_start", F.window("_event", "15 minutes")).agg(
        F.count(F.lit(1)).alias("polls"),
        F.avg("schedule_deviation").alias("mean_deviation_sec"),
        F.sum(F.when(F.col("predicted_arrival_time") == 0, 1).otherwise(0)).cast("bigint").alias("zero_predictions"))
    return (agg.drop("window").writeStream.outputMode("update").foreachBatch(log.writer())
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


# ---------------------------------------------------------------- late alerts

VISIT_FIELDS = ("stop_id", "trip_headsign", "scheduled_arrival_time")
WINDOW_VISIT_KEY = (*DELAY_WINDOW_KEY, *VISIT_FIELDS)
WINDOW_VISIT_SCHEMA = T.StructType([
    T.StructField("route_id", T.StringType()), T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("stop_id", T.StringType()), T.StructField("trip_headsign", T.StringType()),
    T.StructField("scheduled_arrival_time", T.LongType()), T.StructField("worst", T.IntegerType()),
    T.StructField(BATCH, T.LongType())])


def late_alerts(window_visits: DataFrame, late_sec: int = LATE_SEC, min_visits: int = MIN_VISITS,
                share: float = LATE_SHARE) -> DataFrame:
    """Windows with at least `min_visits` visits with a deviation and a late share of at least `share`."""
    n = window_visits.groupBy(*DELAY_WINDOW_KEY).agg(
        F.count(F.lit(1)).alias("visits"), F.count_if(F.col("worst") > late_sec).alias("late_visits"))
    return n.where((F.col("visits") >= min_visits) & (F.col("late_visits") >= F.lit(share) * F.col("visits")))


def late_alerts_stream(polls: DataFrame, seen: BatchTable, emitted: BatchTable, checkpoint: str):
    """Keep the worst deviation of each visit in each window; raise alerts in the batch that causes them.

    Each batch checks only the windows it touched. An alert is emitted once,
    even if later polls lower the window's late share again.
    """
    p = (polls.where(F.col("schedule_deviation").isNotNull()).withColumn("_event", _event_time("observed_at"))
         .withWatermark("_event", LATENESS).withColumn("window_start", window_start()))
    # The event-time window is part of the key, so state of windows older than the watermark is dropped.
    worst = p.groupBy(*WINDOW_VISIT_KEY, F.window("_event", "15 minutes")).agg(F.max("schedule_deviation").alias("worst"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        changed = batch.drop("window").persist()
        seen.writer()(changed, batch_id)
        touched = changed.select(*DELAY_WINDOW_KEY).distinct()
        record_new_alerts(late_alerts(seen.current(WINDOW_VISIT_SCHEMA, touched)), emitted, batch_id)
        changed.unpersist()

    return (worst.writeStream.outputMode("update").foreachBatch(on_batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def record_new_alerts(alerts: DataFrame, emitted: BatchTable, batch_id: int) -> None:
    """Append the alerts not emitted by an earlier batch, so each (route, window) is emitted once."""
    schema = T.StructType(alerts.schema.fields + [T.StructField(BATCH, T.LongType())])
    seen = emitted.all_rows(schema).where(F.col(BATCH) < batch_id).select("route_id", "window_start")
    fresh = alerts.join(seen, ["route_id", "window_start"], "left_anti")
    emitted.writer()(fresh, batch_id)


# ---------------------------------------------------------------- feed quality

QUALITY_KEY = ("route_id", "service_date")


def _service_date() -> F.Column:
    return clock.local_date(clock.local_seconds("scheduled_arrival_time"))


def quality_counts_stream(polls: DataFrame, log: BatchTable, checkpoint: str):
    """Row counts of feed quality per route and service date (all rows, repeats counted)."""
    pred = F.col("predicted_arrival_time")

    def cnt(c):
        return F.sum(F.when(c, 1).otherwise(0)).cast("bigint")

    agg = polls.withColumn("service_date", _service_date()).groupBy("route_id", "service_date").agg(
        F.count(F.lit(1)).alias("polls"), cnt(pred == 0).alias("zero_predictions"),
        cnt(pred.isNull()).alias("null_predictions"), cnt(F.col("trip_headsign").isNull()).alias("null_headsigns"),
        cnt(F.col("number_of_stops_away").isNull()).alias("null_stops_away"))
    return (agg.writeStream.outputMode("update").foreachBatch(log.writer())
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def distinct_count_stream(polls: DataFrame, fields, log: BatchTable, checkpoint: str):
    """Distinct values of `fields` per route and service date."""
    p = polls.withColumn("service_date", _service_date()).dropDuplicates(["route_id", "service_date", *fields])
    agg = p.groupBy("route_id", "service_date").agg(F.count(F.lit(1)).alias("n"))
    return (agg.writeStream.outputMode("update").foreachBatch(log.writer())
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


QUALITY_COUNTS_SCHEMA = T.StructType([
    T.StructField("route_id", T.StringType()), T.StructField("service_date", T.DateType()),
    T.StructField("polls", T.LongType()), T.StructField("zero_predictions", T.LongType()),
    T.StructField("null_predictions", T.LongType()), T.StructField("null_headsigns", T.LongType()),
    T.StructField("null_stops_away", T.LongType()), T.StructField(BATCH, T.LongType())])
DISTINCT_SCHEMA = T.StructType([
    T.StructField("route_id", T.StringType()), T.StructField("service_date", T.DateType()),
    T.StructField("n", T.LongType()), T.StructField(BATCH, T.LongType())])


def quality_table(counts: DataFrame, visits_n: DataFrame, rows_n: DataFrame) -> DataFrame:
    """The feed quality report from the three current count tables."""
    j = (counts.join(visits_n.withColumnRenamed("n", "visits"), list(QUALITY_KEY))
         .join(rows_n.withColumnRenamed("n", "_rows"), list(QUALITY_KEY)))
    return j.select("route_id", "service_date", "polls", "visits", "zero_predictions", "null_predictions",
                    "null_headsigns", "null_stops_away", (F.col("polls") - F.col("_rows")).alias("exact_repeats"))


# ---------------------------------------------------------------- closest poll per visit

def _winner_struct() -> F.Column:
    """Struct whose minimum is the closest poll of a visit (stop-visit ordering)."""
    others = [c for c in POLL_FIELDS if c not in visits.VISIT_KEY and c not in ("observed_at", "number_of_stops_away")]
    return F.struct(
        F.abs(F.col("number_of_stops_away")).alias("_away"),
        (-F.col("observed_at")).alias("_neg_observed"),
        *[F.col(c) for c in others],
        F.col("number_of_stops_away"), F.col("observed_at"))


def visits_stream(polls: DataFrame, log: BatchTable, checkpoint: str, stop_places: DataFrame,
                  route_labels: DataFrame, route_terminals: DataFrame):
    """Closest poll of every visit, kept in state and emitted, labelled, whenever it changes."""
    p = polls.withColumn("_event", _event_time("scheduled_arrival_time")).withWatermark("_event", VISIT_LATENESS)
    best = p.groupBy(*visits.VISIT_KEY, "_event").agg(F.min(_winner_struct()).alias("_w"))

    def label(batch: DataFrame) -> DataFrame:
        flat = batch.select(*visits.VISIT_KEY, "_w.*").select(
            *POLL_FIELDS, F.col("scheduled_arrival_time").alias("_key_time"))
        return visits.label_visits(visits.localize(flat), route_labels, route_terminals, stop_places) \
            .select(*visits.VISIT_COLUMNS, F.col("_key_time").alias("scheduled_arrival_time"))

    return (best.writeStream.outputMode("update").foreachBatch(log.writer(label))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


# ---------------------------------------------------------------- runs emitted when settled

RUN_KEY = ("route_id", "trip_id", "trip_headsign", "route_direction", "start_stop_id", "scheduled_start")
ENDPOINT_KEY = ("route_id", "stop_id", "trip_headsign", "scheduled_arrival_time")


# A stop visit counts as over this long after its expected arrival, even if no poll saw the bus past the stop.
GRACE_SEC = 1800
HOUR_MS = 3_600_000


def _terminal_polls(polls: DataFrame, stop_places: DataFrame, route_terminals: DataFrame) -> DataFrame:
    """The polls of located Start and Stop terminals; of all others only the time, by the hour they are scheduled in.

    Other stops never make a run but tell how far the feed has come. Without a
    route and stop their polls share one visit an hour, so few of them are kept.
    """
    ends = terminal_roles(route_terminals).where(F.col("role").isin("Start", "Stop")).join(
        stop_locations(stop_places).where(F.col("latitude").isNotNull()), "stop_id", "left_semi")
    ends = small_side(ends.select("route_id", "stop_id", F.lit(True).alias("_end")))
    scheduled = F.col("scheduled_arrival_time")
    kept = {c: F.when(F.col("_end"), F.col(c)) for c in POLL_FIELDS}
    kept |= {"observed_at": F.col("observed_at"),
             "scheduled_arrival_time": F.when(F.col("_end"), scheduled).otherwise(scheduled - F.pmod(scheduled, F.lit(HOUR_MS)))}
    return polls.join(ends, ["route_id", "stop_id"], "left").select(*(kept[c].alias(c) for c in POLL_FIELDS))


def trip_pairing_stream(polls: DataFrame, endpoints: BatchTable, runs: BatchTable, checkpoint: str,
                        stop_places: DataFrame, route_labels: DataFrame, route_terminals: DataFrame,
                        grace_sec: int = GRACE_SEC):
    """Emit each run once, in the batch where its Stop terminal visit becomes settled.

    A visit is settled once any of its polls saw the bus past the stop, or
    once the feed has moved on by `grace_sec` after the expected arrival.  The
    closest poll of every terminal visit is kept in the state store; each batch appends
    its changed terminal visits to `endpoints`, pairs the trips that it touched
    or that its time settled, and appends the runs not emitted before to `runs`.
    """
    from transitlens.operators import trips as trip_ops
    p = _terminal_polls(polls, stop_places, route_terminals).withColumn("_event", _event_time("scheduled_arrival_time"))
    p = p.withWatermark("_event", VISIT_LATENESS)
    past = F.coalesce((F.col("number_of_stops_away") < 0) | (F.col("distance_from_stop") < 0), F.lit(False))
    best = p.groupBy(*visits.VISIT_KEY, "_event").agg(
        F.min(_winner_struct()).alias("_w"), F.max(past).alias("passed"), F.max("observed_at").alias("last_poll"))
    trip = ["route_id", "trip_headsign", "direction", "trip_id"]

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        flat = batch.select(*visits.VISIT_KEY, "_w.*", "passed", "last_poll").select(
            *POLL_FIELDS, F.col("scheduled_arrival_time").alias("_key_time"), "passed", "last_poll").persist()
        labelled = visits.label_visits(visits.localize(flat), route_labels, route_terminals, stop_places)
        ends = (labelled.where(F.col("role").isin("Start", "Stop") & F.col("latitude").isNotNull())
                .select(*visits.VISIT_COLUMNS, F.col("_key_time").alias("scheduled_arrival_time"), "passed", "last_poll")
                # The feed's time as of this batch, on the local clock.
                .withColumn("feed_sec", F.lit(flat.agg(F.max(clock.local_seconds("last_poll"))).first()[0]).cast("bigint")))
        endpoints.writer()(ends, batch_id)
        current = endpoints.current(ends.withColumn(BATCH, F.lit(0).cast("bigint")).schema)
        now = current.agg(F.max("feed_sec")).first()[0]
        if now is not None:
            due = F.greatest(clock.ntz_seconds(F.coalesce("predicted_arrival", "scheduled_arrival")),
                             clock.ntz_seconds(F.col("scheduled_arrival"))) + grace_sec
            stops = current.where(F.col("role") == "Stop").withColumn("settled", F.col("passed") | (due <= now))
            earlier = endpoints.all_rows(current.schema.add(BATCH, "long")).where(F.col(BATCH) < batch_id)
            before = earlier.agg(F.max("feed_sec")).first()[0]
            newly = stops.where(F.col("settled") & (due > F.lit(before if before is not None else 0)))
            touched = ends.select(*trip).unionByName(newly.select(*trip)).distinct()
            candidates = current.join(touched, [current[g].eqNullSafe(touched[g]) for g in trip], "left_semi")
            over = stops.where("settled").select(*(F.col(c).alias(f"_{c}") for c in (
                "route_id", "trip_id", "trip_headsign", "stop_id", "scheduled_arrival")))
            paired = trip_ops.pair_trips(candidates)
            ready = paired.join(over, (
                (F.col("route_id") == F.col("_route_id")) & (F.col("trip_id") == F.col("_trip_id"))
                & F.col("trip_headsign").eqNullSafe(F.col("_trip_headsign")) & (F.col("end_stop_id") == F.col("_stop_id"))
                & (F.col("scheduled_end") == F.col("_scheduled_arrival"))), "left_semi")
            known = ready.select(*trip_ops.TRIP_COLUMNS).schema.add(BATCH, "long")
            emitted = runs.all_rows(known).where(F.col(BATCH) < batch_id).select(*RUN_KEY)
            ready = ready.join(emitted, [ready[k].eqNullSafe(emitted[k]) for k in RUN_KEY], "left_anti")
            runs.writer()(ready.select(*trip_ops.TRIP_COLUMNS), batch_id)
        flat.unpersist()

    return (best.writeStream.outputMode("update").foreachBatch(on_batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
