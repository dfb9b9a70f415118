"""Service performance summaries over stop visits and runs.

Every summary is a grouped aggregate with partial (map-side) aggregation;
per-key windows are keyed by stop, trip or day so that no single route has
to be processed in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens.functions import clock
from transitlens.operators.lookups import small_side, stop_locations

EARLY_SEC = 60
LATE_SEC = 300
SEGMENT_MAX_SEC = 3600
BUNCHING_RATIO = 0.25


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def _share(cond: Column, over: Column | None = None) -> Column:
    """Fraction of rows (or of rows where `over` is non-null) meeting `cond`; null if none."""
    if over is None:
        return F.try_divide(_count_if(cond).cast("double"), F.count(F.lit(1)))
    return F.try_divide(_count_if(cond & over.isNotNull()).cast("double"), F.count(over))


# ---------------------------------------------------------------- runs

def on_time_performance(trips: DataFrame, early_sec: int = EARLY_SEC, late_sec: int = LATE_SEC) -> DataFrame:
    """Runs early, on time and late at their final terminal per route, direction and day type."""
    dev = F.col("dropoff_deviation_sec")
    t = trips.where(dev.isNotNull())
    agg = t.groupBy("route_id", "route_direction", "day_type").agg(
        F.count(F.lit(1)).alias("trips"),
        _count_if(dev < -early_sec).alias("early"),
        _count_if(dev > late_sec).alias("late"))
    return agg.select(
        "route_id", "route_direction", "day_type", "trips", "early",
        (F.col("trips") - F.col("early") - F.col("late")).alias("on_time"), "late",
        F.try_divide((F.col("trips") - F.col("early") - F.col("late")).cast("double"), F.col("trips"))
        .alias("on_time_share"))


def delay_growth(trips: DataFrame) -> DataFrame:
    """Mean delay gained between start and stop terminal, and the share of runs gaining."""
    both = trips.where(F.col("pickup_deviation_sec").isNotNull() & F.col("dropoff_deviation_sec").isNotNull())
    gain = (F.col("dropoff_deviation_sec") - F.col("pickup_deviation_sec")).cast("bigint")
    return both.groupBy("route_id", "route_direction", "day_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(gain).alias("mean_gain_sec"),
        _share(gain > 0).alias("share_gaining"))


def route_direction_durations(trips: DataFrame) -> DataFrame:
    """Mean scheduled and actual minutes and terminal deviations per route and direction."""
    return trips.groupBy("route_id", "route_direction").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("scheduled_min").alias("scheduled_avg_min"),
        F.avg("actual_min").alias("actual_avg_min"),
        (F.avg("pickup_deviation_sec") / 60.0).alias("pickup_dev_avg_min"),
        (F.avg("dropoff_deviation_sec") / 60.0).alias("dropoff_dev_avg_min"))


def terminal_usage(trips: DataFrame) -> DataFrame:
    """Runs ending at each terminal of a route direction and their share (short turns)."""
    per_end = trips.groupBy("route_id", "route_direction", "end_stop_id").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("actual_min").alias("mean_actual_min"))
    per_dir = Window.partitionBy("route_id", "route_direction")
    return per_end.select(
        "route_id", "route_direction", "end_stop_id", "trips",
        (F.col("trips") / F.sum("trips").over(per_dir)).alias("share"), "mean_actual_min")


def day_type_comparison(trips: DataFrame) -> DataFrame:
    """Mean actual and scheduled minutes on weekdays, Saturdays and Sundays side by side."""
    def mean_on(day: str, col: str) -> Column:
        return F.avg(F.when(F.col("day_type") == day, F.col(col)))
    return trips.groupBy("route_id", "route_direction").agg(
        mean_on(clock.WEEKDAY, "actual_min").alias("weekday_actual_min"),
        mean_on(clock.SATURDAY, "actual_min").alias("saturday_actual_min"),
        mean_on(clock.SUNDAY, "actual_min").alias("sunday_actual_min"),
        mean_on(clock.WEEKDAY, "scheduled_min").alias("weekday_scheduled_min"),
        mean_on(clock.SATURDAY, "scheduled_min").alias("saturday_scheduled_min"),
        mean_on(clock.SUNDAY, "scheduled_min").alias("sunday_scheduled_min"))


def worst_trips(trips: DataFrame, k: int = 10) -> DataFrame:
    """The k runs of each route with the largest final-terminal delay.

    `row_number() <= k` lets Spark keep only k rows per route on each map
    task before the shuffle, so a busy route sends at most k rows per task.
    """
    w = Window.partitionBy("route_id").orderBy(
        F.col("dropoff_deviation_sec").desc(), F.col("scheduled_start").asc(), F.col("trip_id").asc(),
        F.col("start_stop_id").asc(), F.col("trip_headsign").asc(), F.col("route_direction").asc())
    ranked = trips.where(F.col("dropoff_deviation_sec").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "route_id", "rank", "trip_id", "trip_headsign", "route_direction", "start_stop_id", "scheduled_start",
        "dropoff_deviation_sec", "actual_min")


# ---------------------------------------------------------------- visits

def stop_delay_by_hour(visits: DataFrame) -> DataFrame:
    """Mean and worst deviation per route stop, day type and local hour."""
    v = visits.select("route_id", "stop_id", "schedule_deviation",
                      clock.day_type(F.dayofweek("scheduled_arrival")).alias("day_type"),
                      F.hour("scheduled_arrival").alias("hour"))
    return v.groupBy("route_id", "stop_id", "day_type", "hour").agg(
        F.count(F.lit(1)).alias("visits"),
        F.avg("schedule_deviation").alias("mean_deviation_sec"),
        F.max("schedule_deviation").alias("max_deviation_sec"))


def slot_delay_heatmap(visits: DataFrame, late_sec: int = LATE_SEC) -> DataFrame:
    """Mean deviation and late share per route, weekday and half-hour of scheduled arrival."""
    tod = clock.time_of_day(F.col("scheduled_arrival"))
    v = visits.select("route_id", "schedule_deviation",
                      F.dayofweek("scheduled_arrival").alias("day_of_week"),
                      ((F.floor(tod / 1800)) * 1800).cast("int").alias("slot_tod"))
    dev = F.col("schedule_deviation")
    return v.groupBy("route_id", "day_of_week", "slot_tod").agg(
        F.count(F.lit(1)).alias("visits"),
        F.avg(dev).alias("mean_deviation_sec"),
        _share(dev > late_sec, dev).alias("late_share"))


def delay_by_stop_sequence(visits: DataFrame) -> DataFrame:
    """Mean deviation at each position along each route and headsign."""
    v = visits.where(F.col("stop_sequence").isNotNull() & F.col("trip_headsign").isNotNull())
    return v.groupBy("route_id", "trip_headsign", "stop_sequence").agg(
        F.count(F.lit(1)).alias("visits"),
        F.avg("schedule_deviation").alias("mean_deviation_sec"),
        F.countDistinct("stop_id").alias("stops"))


def busiest_stops(visits: DataFrame, stop_places: DataFrame, k: int = 20) -> DataFrame:
    """Top k stops by observed visits (ties by stop id), with routes served and a name."""
    per_stop = visits.groupBy("stop_id").agg(
        F.count(F.lit(1)).alias("visits"), F.countDistinct("route_id").alias("routes"))
    top = per_stop.orderBy(F.col("visits").desc(), F.col("stop_id").asc()).limit(k)
    names = small_side(stop_locations(stop_places).select("stop_id", "stop_name"))
    ranked = top.join(names, "stop_id", "left").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("visits").desc(), F.col("stop_id").asc())))
    return ranked.select("rank", "stop_id", "visits", "routes", "stop_name")


def trip_completeness(visits: DataFrame) -> DataFrame:
    """Observed stops of each run per service day (the day of arrival minus 3 hours)."""
    v = visits.where(F.col("stop_sequence").isNotNull()).select(
        "route_id", "trip_id", "stop_sequence", "predicted_arrival",
        F.to_date(F.timestamp_add("HOUR", F.lit(-3), F.col("scheduled_arrival"))).alias("service_date"))
    agg = v.groupBy("route_id", "trip_id", "service_date").agg(
        F.count(F.lit(1)).alias("visits"),
        F.max("stop_sequence").alias("max_stop_sequence"),
        F.count("predicted_arrival").alias("with_prediction"))
    return agg.select("route_id", "trip_id", "service_date", "visits", "max_stop_sequence",
                      F.try_divide(F.col("visits").cast("double"), F.col("max_stop_sequence")).alias("completeness"),
                      "with_prediction")


def nearest_rank_percentiles(values: DataFrame, group: str | Sequence[str], value: str,
                             percents: tuple[int, ...] = (50, 90, 95)) -> DataFrame:
    """Exact nearest-rank percentiles per group: the least v with >= p% of values <= v.

    Values are first counted per (group, value) with a partial aggregate, so
    the window that accumulates counts runs over distinct values only, not
    over raw rows; the result is exact and the work per group stays bounded
    by the number of distinct values.
    """
    keys = [group] if isinstance(group, str) else list(group)
    v = values.where(F.col(value).isNotNull())
    counts = v.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    w_run = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_all = Window.partitionBy(*keys)
    cum = counts.select(*keys, value, F.sum("_c").over(w_run).alias("_cum"), F.sum("_c").over(w_all).alias("_n"))
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for p in percents:
        rank = F.floor((F.col("_n") * p + 99) / 100)
        aggs.append(F.min(F.when(F.col("_cum") >= rank, F.col(value))).alias(f"p{p}"))
    out = cum.groupBy(*keys).agg(F.max("_n").alias("visits"), *aggs).drop("_rows")
    return out


def route_delay_percentiles(visits: DataFrame) -> DataFrame:
    return nearest_rank_percentiles(visits, "route_id", "schedule_deviation").select(
        "route_id", "visits", F.col("p50").cast("int"), F.col("p90").cast("int"), F.col("p95").cast("int"))


BUFFER_KEY = ("route_id", "route_direction", "day_type", "start_slot_tod")


def buffer_time_index(trips: DataFrame) -> DataFrame:
    """How much extra time a rider must allow, per route direction, day type and half hour of scheduled start.

    Over runs with an actual run time: the mean scheduled and actual minutes,
    the exact nearest-rank 95th percentile of actual minutes, the buffer time
    index (95th percentile minus mean, over the mean) and the planning time
    index (95th percentile over the mean scheduled minutes).  An index is null
    when its denominator is not positive.
    """
    runs = trips.where(F.col("actual_min").isNotNull()).withColumn(
        "start_slot_tod", (F.floor(clock.time_of_day(F.col("scheduled_start")) / 1800) * 1800).cast("int"))
    p95 = nearest_rank_percentiles(runs, BUFFER_KEY, "actual_min", (95,))
    means = runs.groupBy(*BUFFER_KEY).agg(F.avg("scheduled_min").alias("scheduled_mean_min"),
                                          F.avg("actual_min").alias("actual_mean_min"))
    out = p95.join(means, list(BUFFER_KEY))
    mean, sched, p = F.col("actual_mean_min"), F.col("scheduled_mean_min"), F.col("p95")
    return out.select(
        *BUFFER_KEY, F.col("visits").alias("runs"), "scheduled_mean_min", "actual_mean_min",
        p.alias("p95_actual_min"),
        F.when(mean > 0, (p - mean) / mean).alias("buffer_time_index"),
        F.when(sched > 0, p / sched).alias("planning_time_index"))


def headway_pairs(visits: DataFrame) -> DataFrame:
    """Consecutive visits of a route stop and headsign on a service day, with both headways.

    Pairs whose either prediction is null are left out.
    """
    v = visits.where(F.col("trip_headsign").isNotNull()).select(
        "route_id", "stop_id", "trip_headsign", "trip_id", "scheduled_arrival", "predicted_arrival",
        F.to_date("scheduled_arrival").alias("service_date"))
    w = Window.partitionBy("route_id", "stop_id", "trip_headsign", "service_date").orderBy(
        F.col("scheduled_arrival").asc_nulls_first(), F.col("trip_id").asc_nulls_first())
    nxt = F.lead(F.struct("trip_id", "scheduled_arrival", "predicted_arrival")).over(w)
    p = v.withColumn("_n", nxt).where(F.col("_n").isNotNull())
    p = p.where(F.col("predicted_arrival").isNotNull() & F.col("_n.predicted_arrival").isNotNull())
    return p.select(
        "route_id", "stop_id", "trip_headsign", "service_date",
        F.col("trip_id").alias("first_trip_id"), F.col("_n.trip_id").alias("second_trip_id"),
        F.col("scheduled_arrival").alias("first_scheduled_arrival"),
        F.timestamp_diff("SECOND", F.col("scheduled_arrival"), F.col("_n.scheduled_arrival")).alias("scheduled_headway_sec"),
        F.timestamp_diff("SECOND", F.col("predicted_arrival"), F.col("_n.predicted_arrival")).alias("actual_headway_sec"))


def excess_wait_time(visits: DataFrame) -> DataFrame:
    """Rider wait from actual gaps against scheduled gaps, per route stop, headsign and local hour.

    For riders arriving at random, the mean wait over gaps h is
    sum(h^2) / (2 sum(h)), so uneven gaps lengthen waits even when buses
    keep their average frequency.  Over consecutive pairs with a positive
    scheduled gap (hour of the first bus's scheduled arrival), a bus
    arriving before the one ahead of it counts as a zero gap.  The actual
    wait is null when every actual gap is zero.
    """
    s = F.col("scheduled_headway_sec").cast("double")
    a = F.greatest(F.col("actual_headway_sec"), F.lit(0)).cast("double")
    pairs = headway_pairs(visits).where(F.col("scheduled_headway_sec") > 0).select(
        "route_id", "stop_id", "trip_headsign", F.hour("first_scheduled_arrival").alias("hour"),
        s.alias("_s"), a.alias("_a"))
    agg = pairs.groupBy("route_id", "stop_id", "trip_headsign", "hour").agg(
        F.count(F.lit(1)).alias("pairs"),
        (F.sum(F.col("_s") * F.col("_s")) / (2 * F.sum("_s"))).alias("scheduled_wait_sec"),
        F.try_divide(F.sum(F.col("_a") * F.col("_a")), 2 * F.sum("_a")).alias("actual_wait_sec"))
    return agg.withColumn("excess_wait_sec", F.col("actual_wait_sec") - F.col("scheduled_wait_sec"))


def headway_adherence(visits: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Share of consecutive-bus gaps within `tolerance` of the scheduled gap, per route stop and headsign.

    Over pairs with a positive scheduled gap: `adherent_share` counts actual
    gaps within scheduled x (1 -/+ tolerance), inclusive, `bunched_share`
    those shorter and `gapped_share` those longer.
    """
    sched = F.col("scheduled_headway_sec").cast("double")
    actual = F.col("actual_headway_sec")
    low, high = sched * (1 - tolerance), sched * (1 + tolerance)
    pairs = headway_pairs(visits).where(F.col("scheduled_headway_sec") > 0)
    agg = pairs.groupBy("route_id", "stop_id", "trip_headsign").agg(
        F.count(F.lit(1)).alias("pairs"),
        _count_if(actual.between(low, high)).alias("_ok"),
        _count_if(actual < low).alias("_bunched"),
        _count_if(actual > high).alias("_gapped"))
    n = F.col("pairs")
    return agg.select("route_id", "stop_id", "trip_headsign", "pairs",
                      (F.col("_ok") / n).alias("adherent_share"), (F.col("_bunched") / n).alias("bunched_share"),
                      (F.col("_gapped") / n).alias("gapped_share"))


def headway_regularity(visits: DataFrame) -> DataFrame:
    """Mean scheduled and actual headway and the spread of actual headways per route stop."""
    return headway_pairs(visits).groupBy("route_id", "stop_id", "trip_headsign").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg("scheduled_headway_sec").alias("mean_scheduled_headway_sec"),
        F.avg("actual_headway_sec").alias("mean_actual_headway_sec"),
        F.stddev_pop("actual_headway_sec").alias("sd_actual_headway_sec"))


def bus_bunching(visits: DataFrame, ratio: float = BUNCHING_RATIO) -> DataFrame:
    """Consecutive buses that arrived far closer together than scheduled."""
    p = headway_pairs(visits)
    return p.where((F.col("scheduled_headway_sec") > 0)
                   & (F.col("actual_headway_sec") < F.lit(ratio) * F.col("scheduled_headway_sec")))


def segments(visits: DataFrame, max_sec: int = SEGMENT_MAX_SEC) -> DataFrame:
    """Pairs of visits A -> B of one run: next stop sequence, B scheduled 0..max_sec after A.

    The self-join is an equi-join on (route, trip, headsign, sequence) and on
    the hour of A's scheduled arrival: A is offered under its own hour and
    the next, B under its own, so a trip id that repeats every day only meets
    its own day's visits instead of every day's.
    """
    base = visits.where(F.col("trip_headsign").isNotNull() & F.col("stop_sequence").isNotNull()
                        & F.col("trip_id").isNotNull())
    sec = clock.ntz_seconds(F.col("scheduled_arrival"))
    a = base.select(
        "route_id", "trip_id", "trip_headsign",
        (F.col("stop_sequence") + 1).alias("_next_seq"),
        F.col("stop_id").alias("from_stop_id"),
        sec.alias("from_sec"),
        F.col("predicted_arrival").alias("from_predicted"),
        F.col("scheduled_arrival").alias("from_scheduled"),
        F.explode(F.array(F.floor(sec / max_sec), F.floor(sec / max_sec) + 1)).alias("_bucket"))
    b = base.select(
        F.col("route_id").alias("_r"), F.col("trip_id").alias("_t"), F.col("trip_headsign").alias("_h"),
        F.col("stop_sequence").alias("_seq"),
        F.col("stop_id").alias("to_stop_id"),
        sec.alias("to_sec"),
        F.col("predicted_arrival").alias("to_predicted"),
        F.col("scheduled_arrival").alias("to_scheduled"),
        F.floor(sec / max_sec).alias("_b"))
    cond = ((F.col("route_id") == F.col("_r")) & (F.col("trip_id") == F.col("_t"))
            & (F.col("trip_headsign") == F.col("_h")) & (F.col("_next_seq") == F.col("_seq"))
            & (F.col("_bucket") == F.col("_b")))
    gap = F.col("to_sec") - F.col("from_sec")
    j = a.join(b, cond).where((gap >= 0) & (gap <= max_sec))
    return j.select("route_id", "trip_id", "trip_headsign", "from_stop_id", "to_stop_id",
                    "from_scheduled", "to_scheduled", "from_predicted", "to_predicted",
                    gap.alias("scheduled_sec"),
                    F.timestamp_diff("SECOND", F.col("from_predicted"), F.col("to_predicted")).alias("actual_sec"))


def segment_travel_times(visits: DataFrame) -> DataFrame:
    """Mean scheduled and actual seconds between consecutive stops per route."""
    return segments(visits).groupBy("route_id", "from_stop_id", "to_stop_id").agg(
        F.count(F.lit(1)).alias("segments"),
        F.avg("scheduled_sec").alias("mean_scheduled_sec"),
        F.avg("actual_sec").alias("mean_actual_sec"))


# ---------------------------------------------------------------- polls

def realtime_coverage(polls: DataFrame) -> DataFrame:
    """Share of polls with a real-time prediction per route and local hour of scheduled arrival."""
    hour = (F.floor(clock.seconds_of_day(clock.local_seconds("scheduled_arrival_time")) / 3600)).cast("int")
    pred = F.col("predicted_arrival_time")
    agg = polls.select("route_id", hour.alias("hour"), pred).groupBy("route_id", "hour").agg(
        F.count(F.lit(1)).alias("polls"),
        _count_if(pred == 0).alias("zero_predictions"),
        _count_if(pred.isNull()).alias("null_predictions"))
    return agg.withColumn("coverage", (F.col("polls") - F.col("zero_predictions") - F.col("null_predictions"))
                          / F.col("polls"))


def route_scorecard(polls: DataFrame, trips: DataFrame, route_labels: DataFrame,
                    early_sec: int = EARLY_SEC, late_sec: int = LATE_SEC) -> DataFrame:
    """One row per route: public name, polls and coverage, runs, on-time share, mean run time."""
    from transitlens.operators.lookups import route_names
    pred = F.col("predicted_arrival_time")
    cov = polls.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("polls"),
        _count_if(pred.isNotNull() & (pred != 0)).alias("_covered"))
    dev = F.col("dropoff_deviation_sec")
    runs = trips.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.try_divide(_count_if(dev.between(-early_sec, late_sec)).cast("double"), F.count(dev)).alias("on_time_share"),
        F.avg("actual_min").alias("mean_actual_min"))
    names = small_side(route_names(route_labels))
    out = cov.join(runs, "route_id", "left").join(names, "route_id", "left")
    return out.select("route_id", "route", "polls", (F.col("_covered") / F.col("polls")).alias("coverage"),
                      F.coalesce(F.col("trips"), F.lit(0)).cast("bigint").alias("trips"),
                      "on_time_share", "mean_actual_min")


def prediction_errors(polls: DataFrame) -> DataFrame:
    """Distinct polls with a real-time prediction and how far it missed the visit's final estimate.

    The final estimate is the prediction of the visit's closest poll (as in
    stop visits).  It is found with a window over the visit key on the polls
    themselves, so no join back to the visits is needed; the distinct step
    reuses the same partitioning.
    """
    from transitlens.operators.visits import VISIT_KEY, closeness_order, impute_prediction
    w = Window.partitionBy(*VISIT_KEY).orderBy(*closeness_order()).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    win = F.first(F.struct("predicted_arrival_time", "scheduled_arrival_time", "schedule_deviation")).over(w)
    p = polls.withColumn("_win", win)
    final = impute_prediction(F.col("_win.predicted_arrival_time"), F.col("_win.scheduled_arrival_time"),
                              F.col("_win.schedule_deviation"))
    pred = F.col("predicted_arrival_time")
    p = (p.where(pred.isNotNull() & (pred != 0))
         .withColumn("_final_sec", clock.ntz_seconds(final) - F.lit(clock.LOCAL_OFFSET_SEC))
         .drop("_win").distinct())
    lead_min = F.floor((pred - F.col("observed_at")) / 60000)
    p = p.withColumn("lead_min", lead_min).where((F.col("lead_min") >= 0) & F.col("_final_sec").isNotNull())
    return p.select(
        "route_id", "stop_id", "trip_id", "observed_at", "predicted_arrival_time",
        clock.local_date(clock.local_seconds("observed_at")).alias("service_date"), "lead_min",
        F.least(F.floor(F.col("lead_min") / 5) * 5, F.lit(60)).cast("int").alias("lead_bucket"),
        (clock.epoch_seconds(pred) - F.col("_final_sec")).alias("error_sec"))


def prediction_error_by_lead_time(polls: DataFrame) -> DataFrame:
    """Mean and mean absolute prediction error by route and five-minute lead bucket."""
    return prediction_errors(polls).groupBy("route_id", "lead_bucket").agg(
        F.count(F.lit(1)).alias("polls"),
        F.avg("error_sec").alias("mean_error_sec"),
        F.avg(F.abs(F.col("error_sec"))).alias("mean_abs_error_sec"))


def stop_dwell_times(visits: DataFrame) -> DataFrame:
    """Scheduled versus actual dwell (departure minus arrival) at each route stop.

    Actual dwell uses the closest poll's predicted departure and arrival; visits
    missing either are left out of the actual mean and the overrun share.
    """
    sched = F.timestamp_diff("SECOND", F.col("scheduled_arrival"), F.col("scheduled_departure"))
    actual = F.timestamp_diff("SECOND", F.col("predicted_arrival"), F.col("predicted_departure"))
    v = visits.select("route_id", "stop_id", sched.alias("_s"), actual.alias("_a"))
    return v.groupBy("route_id", "stop_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.avg("_s").alias("mean_scheduled_dwell_sec"),
        F.avg("_a").alias("mean_actual_dwell_sec"),
        _share(F.col("_a") > F.col("_s"), F.col("_a")).alias("overrun_share"))


def daily_on_time_trend(trips: DataFrame, early_sec: int = EARLY_SEC, late_sec: int = LATE_SEC) -> DataFrame:
    """On-time share of each route direction per service date (the date of the scheduled start)."""
    dev = F.col("dropoff_deviation_sec")
    t = trips.where(dev.isNotNull()).withColumn("service_date", F.to_date("scheduled_start"))
    agg = t.groupBy("route_id", "route_direction", "service_date").agg(
        F.count(F.lit(1)).alias("trips"),
        _count_if(dev.between(-early_sec, late_sec)).alias("on_time"),
        F.avg(dev).alias("mean_dropoff_deviation_sec"))
    return agg.withColumn("on_time_share", F.col("on_time") / F.col("trips"))
