"""Learned models: run delay at the final terminal, and a correction of real-time predictions.

Both are fitted with grouped aggregates (distributed, one pass over the
training rows) and applied with joins to small coefficient tables, so they
scale like any other aggregate.  Group medians are shrunk toward the value of
the enclosing group (`prior` pseudo-observations), so sparse cells borrow
strength from their route and direction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.functions import clock

PRIOR = 20.0
BROADCAST_KEYS = 500_000


def _level_stats(train: DataFrame, target: str, levels: Sequence[Sequence[str]]) -> list[DataFrame]:
    """Per level (coarse to fine) a table of keys -> (median, n) of the target.

    Medians (one-pass approximate quantiles) suit an absolute-error score
    and the heavy tail of delays.
    """
    return [train.groupBy(*lv).agg(F.percentile_approx(target, 0.5, 1000).cast("double").alias(f"_m{i}"),
                                   F.count(target).alias(f"_n{i}"))
            for i, lv in enumerate(levels)]


def _predict(rows: DataFrame, tables: list[DataFrame], levels: Sequence[Sequence[str]], global_value: float,
             prior: float, out: str) -> DataFrame:
    """Blend each level's median with the coarser prediction by n / (n + prior)."""
    from transitlens.plans.storage import shared_root
    shared_root(rows.sparkSession)
    pred = F.lit(float(global_value))
    for i, (lv, t) in enumerate(zip(levels, tables)):
        t = t.checkpoint()  # a few numbers for each key; its real size decides how it is joined
        rows = rows.join(F.broadcast(t) if t.count() <= BROADCAST_KEYS else t, list(lv), "left")
        n = F.coalesce(F.col(f"_n{i}"), F.lit(0))
        m = F.coalesce(F.col(f"_m{i}"), F.lit(0.0))
        rows = rows.withColumn(f"_p{i}", (n * m + F.lit(prior) * pred) / (n + F.lit(prior)))
        pred = F.col(f"_p{i}")
    keep = [c for c in rows.columns if not c.startswith(("_m", "_n", "_p"))]
    return rows.withColumn(out, pred).select(*keep, out)


DELAY_LEVELS = (("route_id",), ("route_id", "route_direction"), ("route_id", "route_direction", "day_type"),
                ("route_id", "route_direction", "day_type", "slot_tod"))


def delay_features(trips: DataFrame) -> DataFrame:
    """Runs with a final deviation, their slot of scheduled end and service date."""
    tod = clock.time_of_day(F.col("scheduled_end"))
    return trips.where(F.col("dropoff_deviation_sec").isNotNull()).select(
        "route_id", "route_direction", "day_type", (F.floor(tod / 1800) * 1800).cast("int").alias("slot_tod"),
        "trip_id", "scheduled_start", F.to_date("scheduled_start").alias("service_date"),
        F.col("dropoff_deviation_sec").cast("double").alias("delay_sec"))


def arrival_delay_model(trips: DataFrame, prior: float = PRIOR) -> DataFrame:
    """Fit on every service day but the last, and score the last one.

    Returns the held-out runs with `predicted_delay_sec` (shrunk group medians
    by route, direction, day type and slot) and `baseline_delay_sec` (the
    training median), for the caller to compare.
    """
    feats = delay_features(trips)
    cut = F.col("service_date") == F.lit(feats.agg(F.max("service_date")).first()[0])
    train, test = feats.where(~cut), feats.where(cut)
    overall = train.agg(F.percentile_approx("delay_sec", 0.5, 1000)).first()[0] or 0.0
    tables = _level_stats(train, "delay_sec", DELAY_LEVELS)
    scored = _predict(test, tables, DELAY_LEVELS, overall, prior, "predicted_delay_sec")
    return scored.withColumn("baseline_delay_sec", F.lit(float(overall)))


BIAS_LEVELS = (("route_id",), ("route_id", "lead_bucket"))


def prediction_bias_correction(errors: DataFrame, prior: float = PRIOR) -> DataFrame:
    """Learn the typical prediction error per route and lead bucket before the last service day; correct the rest.

    `errors` are polls with route_id, lead_bucket, error_sec (prediction minus
    final estimate), predicted seconds and the poll's service date.  Returns
    held-out polls with the learned bias and the corrected error.
    """
    cut_day = errors.agg(F.max("service_date")).first()[0]
    train, test = errors.where(F.col("service_date") < F.lit(cut_day)), errors.where(F.col("service_date") == F.lit(cut_day))
    overall = train.agg(F.percentile_approx("error_sec", 0.5, 1000)).first()[0] or 0.0
    tables = _level_stats(train, "error_sec", BIAS_LEVELS)
    scored = _predict(test, tables, BIAS_LEVELS, overall, prior, "bias_sec")
    return scored.withColumn("corrected_error_sec", F.col("error_sec") - F.col("bias_sec"))
